"""Simple aggregations of scores, transactions and draft picks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by, struct, try_divide

from touchline.analytics.basics import deduplicate_scores, deduplicate_transactions
from touchline.analytics.transfers import (
    SWAP_COLUMNS,
    transfer_count_exprs,
    count_weekly_transfers,
)
from touchline.functions.game import is_accepted, is_waiver
from touchline.functions.numbers import round_half_even, truncate
from touchline.operators.dedupe import first_per_group
from touchline.operators.histogram import histogram
from touchline.operators.reshape import counts_by_code, fill_grid, pivot_values
from touchline.operators.sizing import repartition_by_row_count
from touchline.operators.statistics import Statistics, describe, describe_subsets
from touchline.rules import (
    GAMEWEEK_COLUMNS,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    RESULT_NAMES,
    SQUAD_KEY,
)
from touchline.sources.tables import Tables

PROFILE_KEYS = ("event", "kind", "result")
PROFILE_STATISTICS = {
    "priority": ("count", "sum", "nunique", "min", "max", "mean", "median", "std"),
    "entry": ("nunique",),
    "added": ("nunique",),
}


def _read_scores(spark: SparkSession, source: str) -> DataFrame:
    return deduplicate_scores(Tables(spark, source).manager_history)


def _read_transactions(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return deduplicate_transactions(Tables(spark, source).league_transactions, *columns)


def transaction_profile(
    spark: SparkSession,
    source: str,
    keys: Sequence[str] = PROFILE_KEYS,
    statistics: Statistics = PROFILE_STATISTICS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute transaction statistics across all leagues, grouped by every non-empty subset of ``keys``.

    If ``statistics`` is a list, it applies to ``priority``, ``entry`` and ``added``. Pass
    ``within=["league_id"]`` to profile each league separately.
    """
    measures = statistics if isinstance(statistics, Mapping) else PROFILE_STATISTICS
    transactions = Tables(spark, source).league_transactions
    deduplicated = deduplicate_transactions(
        repartition_by_row_count(transactions, ["id"]),
        *dict.fromkeys([*within, *keys, *measures])
    )
    return describe_subsets(
        deduplicated.drop("id"), keys, statistics, within, sized_by=transactions
    )


def league_week_points(spark: SparkSession, source: str) -> DataFrame:
    """Sum points by league and gameweek."""
    return describe(_read_scores(spark, source), LEAGUE_WEEK_KEY, {"points": ["sum"]})


def weekly_lows(spark: SparkSession, source: str) -> DataFrame:
    """Return the minimum score and minimum running total by league and gameweek."""
    return describe(_read_scores(spark, source).drop("entry"), LEAGUE_WEEK_KEY, ["min"])


def weekly_medians(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact median score and running total by league and gameweek."""
    return describe(
        _read_scores(spark, source).drop("entry"), LEAGUE_WEEK_KEY, ["median"]
    )


def league_mean_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean gameweek score of each league."""
    return describe(_read_scores(spark, source), LEAGUE_KEY, {"points": ["mean"]})


def personal_bests(spark: SparkSession, source: str) -> DataFrame:
    """Return each manager's maximum score and maximum running total."""
    return describe(_read_scores(spark, source).drop("event"), MANAGER_KEY, ["max"])


def score_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute the sample standard deviation of each manager's scores; null for a single score."""
    return describe(_read_scores(spark, source), MANAGER_KEY, {"points": ["std"]})


def typical_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each manager's mean score, truncated toward zero to an integer."""
    return (
        _read_scores(spark, source)
        .groupBy(*MANAGER_KEY)
        .agg(truncate(avg("points")).alias("typical_points"))
    )


def game_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum gameweek, score and running total across all leagues."""
    max_exprs = [
        F.max(name).alias(name) for name in ("event", "points", "total_points")
    ]
    return Tables(spark, source).manager_history.agg(*max_exprs)


def total_points_grid(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each manager's running total into one column per gameweek."""
    return pivot_values(
        _read_scores(spark, source),
        MANAGER_KEY,
        "event",
        "total_points",
        GAMEWEEK_COLUMNS,
    )


def weekly_score_histograms(
    spark: SparkSession, source: str, bins: int | None = None
) -> DataFrame:
    """Compute a histogram of scores across all leagues for each gameweek."""
    return histogram(_read_scores(spark, source), "points", ["event"], bins)


def transaction_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Count each league's transactions and their non-null ``result``, ``priority`` and ``added`` values."""
    return describe(
        _read_transactions(spark, source, *LEAGUE_KEY, "result", "priority", "added"),
        LEAGUE_KEY,
        ["count"],
    )


def transfer_variety(spark: SparkSession, source: str) -> DataFrame:
    """Count the distinct gameweeks, players, kinds and results in each manager's transactions."""
    transactions = Tables(spark, source).league_transactions.select(
        *SQUAD_KEY, *SWAP_COLUMNS, "kind", "result"
    )
    return describe(transactions, MANAGER_KEY, ["nunique"])


def trading_gameweeks(spark: SparkSession, source: str) -> DataFrame:
    """Return each league's gameweeks with at least one transaction."""
    return Tables(spark, source).league_transactions.select(*LEAGUE_WEEK_KEY).distinct()


def activity_grid(spark: SparkSession, source: str) -> DataFrame:
    """Return zero-filled transfer counts per active manager for each gameweek with transactions in their league."""
    transactions = Tables(spark, source).league_transactions
    return fill_grid(
        count_weekly_transfers(transactions),
        LEAGUE_KEY,
        ["entry"],
        "event",
        sized_by=transactions,
    )


def weekly_results(spark: SparkSession, source: str) -> DataFrame:
    """Count transactions by league and gameweek, with one column per known result code."""
    transactions = _read_transactions(spark, source, *LEAGUE_WEEK_KEY, "result")
    return transactions.groupBy(*LEAGUE_WEEK_KEY).agg(
        *counts_by_code(col("result"), RESULT_NAMES)
    )


def success_by_player(spark: SparkSession, source: str) -> DataFrame:
    """Count attempted and successful transfers for each player signed at least once."""
    counts = (
        _read_transactions(spark, source, "element_in", "result")
        .groupBy("element_in")
        .agg(*transfer_count_exprs())
    )
    return counts.where(col("successful_transfers") > 0)


def waiver_acceptance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each manager's waiver acceptance rate to two decimal places, excluding pending claims."""
    claims = deduplicate_transactions(
        Tables(spark, source).league_transactions.where(is_waiver()),
        *MANAGER_KEY,
        "result"
    )
    acceptance_rate = try_divide(count_if(is_accepted()), count("result"))
    return claims.groupBy(*MANAGER_KEY).agg(
        round_half_even(acceptance_rate).alias("accepted_ratio")
    )


def first_signings(spark: SparkSession, source: str) -> DataFrame:
    """Return each manager's first accepted transfer."""
    accepted = (
        Tables(spark, source)
        .league_transactions.where(is_accepted())
        .select("id", *SQUAD_KEY, *SWAP_COLUMNS)
    )
    return first_per_group(accepted, MANAGER_KEY, ["event", "id"])


def auto_pick_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count total and automatic draft picks per league."""
    by_league = Tables(spark, source).draft_choices.groupBy(*LEAGUE_KEY)
    return by_league.agg(
        count("*").alias("picks"), count_if("was_auto").alias("auto_picks")
    )


def opening_choices(spark: SparkSession, source: str) -> DataFrame:
    """Return the first player drafted by each manager."""
    first_pick = min_by("element", struct("overall_pick", "id"))
    return (
        Tables(spark, source)
        .draft_choices.groupBy(*MANAGER_KEY)
        .agg(first_pick.alias("element"))
    )
