"""Deduplicated raw tables and the small lookups shared by most analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from touchline.operators.dedupe import deduplicate_within_groups
from touchline.operators.sizing import broadcast_if_small
from touchline.rules import MANAGER_KEY, PLAYER_WEEK_KEY, SQUAD_KEY


def members(entries: DataFrame) -> DataFrame:
    """Return one row per listed manager, with the short name from their earliest membership as ``manager``.

    Idempotent, so a job can compute the result once and pass it to each step as ``entries``.
    """
    if entries.columns == [*MANAGER_KEY, "manager"]:
        return entries
    return (
        entries.where(col("entry_id").isNotNull())
        .groupBy("league_id", col("entry_id").alias("entry"))
        .agg(min_by("short_name", struct("id", "short_name")).alias("manager"))
    )


def deduplicate_scores(history: DataFrame) -> DataFrame:
    """Return one row per manager and gameweek, with ``points`` and the source's running ``total_points``.

    The source's rank, transfer and bench columns are dropped because they are unreliable.
    """
    return history.groupBy(*SQUAD_KEY).agg(
        *[F.max(name).alias(name) for name in ("points", "total_points")]
    )


def deduplicate_picks(
    picks: DataFrame, group_keys: Sequence[str] = SQUAD_KEY
) -> DataFrame:
    """Return distinct picks, partitioned for grouping by ``group_keys``."""
    return deduplicate_within_groups(
        picks.select(*SQUAD_KEY, "slot", "element"), group_keys
    )


def deduplicate_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct transactions, selecting only ``id`` and the given columns to reduce shuffle size."""
    return transactions.select("id", *columns).distinct()


def sum_weekly_points(matches: DataFrame) -> DataFrame:
    """Build a lookup of ``points`` per player and gameweek, summed over that gameweek's matches."""
    return broadcast_if_small(
        matches.groupBy(*PLAYER_WEEK_KEY).agg(F.sum("total_points").alias("points"))
    )


def join_lookup(
    df: DataFrame, join_key: str, dimension: DataFrame, **columns: str
) -> DataFrame:
    """Left join columns from a game-wide ``dimension`` table on ``join_key`` = ``id``; null if unmatched.

    Each keyword argument maps an output column name to its source column.
    """
    lookup_columns = [col(source).alias(name) for name, source in columns.items()]
    lookup = broadcast_if_small(
        dimension.select(col("id").alias("_id"), *lookup_columns)
    )
    return (
        df.drop(*columns).join(lookup, col(join_key) == col("_id"), "left").drop("_id")
    )
