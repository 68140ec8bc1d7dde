"""Pivots, gap filling and other reshaping along a low-cardinality axis, such as the gameweeks of a season."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    lit,
    map_from_entries,
    raise_error,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from touchline.functions.numbers import or_zero
from touchline.operators.ranking import Total, with_group_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_max_literal(df: DataFrame, name: str) -> Column:
    """Return a column's maximum as a literal, so that filters using it can skip files and row groups."""
    return lit(df.agg(F.max(name)).first()[0]).cast(df.schema[name].dataType)


def expand_along_axis(df: DataFrame, axis: str, seen_in: DataFrame) -> DataFrame:
    """Repeat each row for every distinct value of the low-cardinality ``axis`` column in ``seen_in``."""
    axis_values = seen_in.agg(collect_set(axis)).scalar()
    return df.withColumn(axis, axis_values).withColumn(axis, explode(axis))


def counts_by_code(code: Column, labels: Mapping[str, str]) -> list[Column]:
    """Return one count expression per code in ``labels``, aliased to its label; other codes are ignored."""
    return [count_if(code == value).alias(label) for value, label in labels.items()]


def pivot_values(
    df: DataFrame, keys: Sequence[str], axis: str, value_column: str, labels: Mapping
) -> DataFrame:
    """Pivot from long to wide without aggregating: one column per listed ``axis`` value, named by its label.

    Missing cells are null. Multiple rows for the same cell fail the job.
    """
    cell = when(col(axis).isin(list(labels)), struct(axis, value_column))
    collected = df.groupBy(*keys).agg(collect_list(cell).alias("_cells"))
    axis_values = col("_cells")[axis]
    error_message = concat(lit("Two rows for one cell of "), to_json(struct(*keys)))
    cell_map = when(
        size(array_distinct(axis_values)) == size(axis_values),
        map_from_entries("_cells"),
    )
    validated = collected.select(
        *keys, cell_map.otherwise(raise_error(error_message)).alias("_cells")
    )
    lookup = col("_cells")
    return validated.select(
        *keys,
        *[lookup[axis_value].alias(label) for axis_value, label in labels.items()]
    )


def fill_grid(
    df: DataFrame,
    within: Sequence[str],
    row_keys: Sequence[str],
    axis: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Expand each ``row_keys`` combination to every ``axis`` value in its group, filling gaps with zeros.

    ``df`` must have at most one row per cell and a non-null axis. Each combination's cells are emitted
    together, in ascending order. A group's axis values are collected into a small array to avoid a self-join.
    """
    measures = [name for name in df.columns if name not in (*within, *row_keys, axis)]
    axis_values = Total("_axis", collect_set(axis))
    collected = (
        with_group_columns(df, within, [axis_values], sized_by)
        .groupBy(*within, *row_keys)
        .agg(
            sort_array(first("_axis")).alias("_axis"),
            map_from_entries(collect_list(struct(axis, struct(*measures)))).alias(
                "_cells"
            ),
        )
    )
    cell = try_element_at("_cells", col(axis))
    filled_measures = [or_zero(cell[name]).alias(name) for name in measures]
    return collected.withColumn(axis, explode("_axis")).select(
        *within, *row_keys, axis, *filled_measures
    )


def with_zero_period(
    df: DataFrame, keys: Sequence[str], flag_column: str = "is_start"
) -> DataFrame:
    """Add one row per key, marked by ``flag_column``, with 0 in every non-key numeric column, including the period."""
    zeros = {
        field.name: lit(0).cast(field.dataType)
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, NumericType)
    }
    zero_rows = (
        df.select(*keys).distinct().withColumns({**zeros, flag_column: lit(True)})
    )
    return union_by_name([df.withColumn(flag_column, lit(False)), zero_rows])
