"""Removal of duplicate and superseded rows, always with a map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    inline,
    lit,
    shiftright,
    struct,
)

from touchline.operators.sizing import repartition_if_small


def deduplicate_within_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows, partitioned by ``keys``. Intended for groups with few distinct rows.

    Each group is shuffled as one record, regardless of its number of duplicates. Unlike with
    ``distinct``, downstream aggregations, windows and joins on the same keys need no further shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    collected = (
        repartition_if_small(df, keys)
        .groupBy(*keys)
        .agg(collect_set(struct(*value_columns)).alias("_rows"))
    )
    return collected.select(*keys, inline("_rows")).select(*df.columns)


def count_distinct_rows(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str], name: str
) -> DataFrame:
    """Compute each group's exact distinct count over ``id_columns``, the last of which must be an integer.

    Neighbouring integers are packed into a 64-bit mask before the shuffle, so a squad's fifteen slots
    and all their duplicates are shuffled as one value.
    """
    *prefix_columns, int_column = id_columns
    mask = bit_or(
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            col(int_column).bitwiseAND(63).cast("int"),
        )
    )
    bucket_counts = df.groupBy(*keys, *prefix_columns, shiftright(int_column, 6)).agg(
        bit_count(mask).alias(name)
    )
    return bucket_counts.groupBy(*keys).agg(F.sum(name).alias(name))


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies a small limit both before and after the shuffle, so no task receives a whole skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")
