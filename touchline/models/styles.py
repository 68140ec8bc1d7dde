"""Playing styles: managers clustered by their scoring and transaction behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from touchline.analytics.basics import deduplicate_scores, deduplicate_transactions
from touchline.functions.game import is_accepted
from touchline.functions.numbers import or_zero
from touchline.operators.reshape import counts_by_code
from touchline.rules import FREE_AGENT, MANAGER_KEY, WAIVER
from touchline.runtime import cached, materialize, run_concurrently

HABIT_FEATURES = ["mean_points", "waiver_rate", "free_agent_rate", "success_share"]
NUM_STYLES = 4


def compute_manager_habits(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each manager's mean score, waiver and free-agent moves per gameweek, and success rate.

    The success rate only counts transactions that have a result.
    """
    score_stats = (
        deduplicate_scores(history)
        .groupBy(*MANAGER_KEY)
        .agg(avg("points").alias("mean_points"), count("*").alias("gameweeks"))
    )
    transaction_stats = (
        deduplicate_transactions(transactions, *MANAGER_KEY, "kind", "result")
        .groupBy(*MANAGER_KEY)
        .agg(
            *counts_by_code(
                col("kind"), {WAIVER: "waivers", FREE_AGENT: "free_agents"}
            ),
            try_divide(count_if(is_accepted()), count("result")).alias("success_share"),
        )
    )
    return score_stats.join(transaction_stats, MANAGER_KEY, "left").select(
        *MANAGER_KEY,
        or_zero("mean_points").alias("mean_points"),
        (or_zero("waivers") / col("gameweeks")).alias("waiver_rate"),
        (or_zero("free_agents") / col("gameweeks")).alias("free_agent_rate"),
        or_zero("success_share").alias("success_share"),
    )


def cluster_styles(
    habits: DataFrame, num_clusters: int = NUM_STYLES, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``cluster`` column using k-means on the standardized features, ignoring constant ones.

    A single run can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    habits = materialize(habits)
    stats = habits.agg(
        *[
            struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
            for name in HABIT_FEATURES
        ]
    )
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, varies) in zip(HABIT_FEATURES, stats.first())
        if varies
    ]
    if not scaled_features:
        return habits.withColumn("cluster", lit(0))
    features_df = habits.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="cluster"
        )
        for seed in range(num_runs)
    ]
    with cached(features_df.select("features")) as training_df:
        models = run_concurrently(
            habits.sparkSession,
            [partial(estimator.fit, training_df) for estimator in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
