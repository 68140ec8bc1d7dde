"""Frequency tables: one row per group and distinct ``_value``, with its count in ``_rows``.

Counts are partially aggregated before the shuffle, so downstream cost scales with the number of
distinct values rather than the number of rows in a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when


def count_frequencies(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    return df.groupBy(*keys, value.alias("_value")).agg(count(value).alias("_rows"))


def with_running_count(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group's row count as ``_size`` and the cumulative count at or below each value as ``_through``."""
    window = Window.partitionBy(*keys)
    return frequencies.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy("_value")),
            "_size": F.sum("_rows").over(window),
        }
    )


def quantile(probability: float, min_fn: Callable[[Column], Column] = F.min) -> Column:
    """Compute an exact, linearly interpolated quantile over the output of :func:`with_running_count`.

    Returns an aggregate expression, unless ``min_fn`` computes the group minimum over a window.
    """
    position = (col("_size") - 1) * probability
    lower, upper = (
        min_fn(when(col("_through") > index, col("_value").cast("double")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * min_fn(position - floor(position))
