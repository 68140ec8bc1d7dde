"""Null-safe and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.runtime import materialize


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *extra_conditions: Column,
) -> DataFrame:
    """Join on ``keys``, treating nulls as equal as ``groupBy`` does, and keep the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, *extra_conditions], how
    ).drop(*right_keys.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a summary that was just aggregated by the join keys.

    Spark would reuse the aggregation's partitioning and so could not split a hot key. Materializing
    the summary first lets Spark broadcast it if small, or shuffle it and split skewed partitions if large.
    """
    return join_null_safe(df, materialize(summary), keys, how)


def overwrite_by_key(
    base: DataFrame, replacements: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``replacements`` into ``base``, replacing all existing rows for each matching key."""
    return join_null_safe(
        base, replacements.select(*keys), keys, "left_anti"
    ).unionByName(replacements)
