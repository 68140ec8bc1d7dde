"""Game-wide analytics across all leagues: player ownership, transfer demand and score percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from touchline.analytics.basics import deduplicate_scores, deduplicate_transactions
from touchline.functions.game import is_accepted
from touchline.operators.cooccurrence import frequent_pairs
from touchline.operators.pagerank import page_rank
from touchline.operators.sizing import repartition_if_small
from touchline.rules import SQUAD_PARTITION_KEY, MANAGER_KEY, PLAYER_WEEK_KEY, SQUAD_KEY

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
SKETCH_PRECISION = 14
PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
MIN_PAIR_SHARE = 0.01


def estimate_owners(picks: DataFrame) -> DataFrame:
    """Estimate distinct ``managers`` and ``leagues`` owning each player, per gameweek and season (null ``event``).

    HyperLogLog sketches have a fixed size regardless of cardinality and ignore duplicates. The
    season sketch is the union of the gameweek sketches, so the picks are scanned only once.
    """
    owner_keys = {"managers": xxhash64(*MANAGER_KEY), "leagues": col("league_id")}
    weekly_sketches = (
        repartition_if_small(
            picks.select(*MANAGER_KEY, *PLAYER_WEEK_KEY), PLAYER_WEEK_KEY
        )
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            *[
                hll_sketch_agg(key, SKETCH_PRECISION).alias(name)
                for name, key in owner_keys.items()
            ]
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in owner_keys
    ]
    return weekly_sketches.groupingSets(
        [PLAYER_WEEK_KEY, ["element"]], *PLAYER_WEEK_KEY
    ).agg(*estimates)


def estimate_percentiles(history: DataFrame) -> DataFrame:
    """Estimate percentiles of all managers' scores per gameweek and season (null ``event``) from mergeable sketches."""
    estimates = percentile_approx(
        "points", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    summary = (
        deduplicate_scores(history)
        .rollup("event")
        .agg(count("*").alias("scores"), estimates.alias("at"))
    )
    return summary.select(
        "event",
        "scores",
        *[get("at", i).alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
    )


def find_frequent_pairs(
    picks: DataFrame, min_support: float = MIN_PAIR_SHARE
) -> DataFrame:
    """Find player pairs that co-occur in at least a ``min_support`` fraction of all squads, with exact counts."""
    squad_picks = repartition_if_small(
        picks.select(*SQUAD_KEY, "element"), SQUAD_PARTITION_KEY
    )
    squads = (
        squad_picks.groupBy(*SQUAD_PARTITION_KEY)
        .agg(collect_set("element").alias("held"))
        .select("held")
    )
    return frequent_pairs(squads, min_support).toDF(
        "element_a", "element_b", "squads", "total_squads"
    )


def rank_demand(transactions: DataFrame) -> DataFrame:
    """Run PageRank over accepted transfers. A player scores highly when signed to replace high-demand players."""
    transfers = transactions.where(
        is_accepted() & (col("element_in") != col("element_out"))
    )
    edges = deduplicate_transactions(transfers, "element_out", "element_in").toDF(
        "id", "source", "target"
    )
    return page_rank(edges).toDF("element", "signings", "releases", "score")
