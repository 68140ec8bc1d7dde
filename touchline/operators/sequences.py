"""Row numbers and lagged values within ordered groups of any size. The sort order must have no ties."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, spark_partition_id

from touchline.operators.joins import join_null_safe, join_summary
from touchline.operators.sizing import dispatch_by_group_size
from touchline.runtime import materialize

Order = Sequence[Column | str]


def number_across_tasks(
    frame: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Number each group's rows from 1, using range partitioning to spread the group across tasks.

    A row's number is its local row number plus the group's row count in earlier partitions. The data
    is materialized first, so both steps see the same partition boundaries even after a task retry.
    """
    partitioned = frame.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned)
    partition_keys = [*keys, "_slice"]
    partition_counts = materialized.groupBy(*partition_keys).agg(
        count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_rows")
    offsets = partition_counts.select(*partition_keys, rows_before.alias("_offset"))
    locally_numbered = materialized.withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)),
    )
    joined = join_summary(locally_numbered, offsets, partition_keys, "inner")
    return joined.select(*frame.columns, (col("_offset") + col("_place")).alias(name))


def with_row_number(
    frame: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a one-based row number within each group."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    return dispatch_by_group_size(
        frame,
        keys,
        small=lambda df: df.withColumn(name, row_number),
        large=partial(number_across_tasks, keys=keys, order=order, name=name),
        sized_by=sized_by,
    )


def with_previous(
    frame: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_column: str,
    name: str,
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Add the previous row's ``value_column`` as ``name``, or null for the first row of a group."""

    def lag_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            name, lag(value_column).over(Window.partitionBy(*keys).orderBy(*order))
        )

    def lag_by_self_join(df: DataFrame) -> DataFrame:
        numbered = number_across_tasks(df, keys, order, "_number")
        shifted = numbered.select(
            *keys, (col("_number") + 1).alias("_number"), col(value_column).alias(name)
        )
        return join_null_safe(numbered, shifted, [*keys, "_number"], "left").drop(
            "_number"
        )

    return dispatch_by_group_size(
        frame,
        keys,
        small=lag_by_window,
        large=lag_by_self_join,
        sized_by=sized_by,
        row_weight=row_weight,
    )
