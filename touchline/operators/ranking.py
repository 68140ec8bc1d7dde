"""Per-row ranks and group aggregates, exact for groups of any size.

Normal-sized groups share one shuffle and are sorted within their partition. Oversized groups are
not colocated: their distinct values are counted and ranked, and the ranks are joined back.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.functions.arrays import items_at, run_end_positions
from touchline.functions.numbers import or_zero
from touchline.operators.frequencies import count_frequencies
from touchline.operators.joins import join_null_safe, join_summary
from touchline.operators.sizing import dispatch_by_group_size, colocate_groups
from touchline.runtime import materialize


@dataclass(frozen=True, eq=False)
class Rank:
    """The descending rank of ``value``. Ties get their average rank (1, 2.5, 2.5, 4).

    Null values are excluded and get a null rank. ``per`` lists additional grouping columns.
    """

    name: str
    value: Column
    per: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Total:
    """An aggregate over the row's whole group. ``per`` lists additional grouping columns."""

    name: str
    aggregate: Column
    per: tuple[str, ...] = ()


def with_group_columns(
    frame: DataFrame,
    within: Sequence[str],
    columns: Sequence[Rank | Total],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ranks and totals grouped by ``within``. See ``dispatch_by_group_size`` for ``sized_by``."""
    return dispatch_by_group_size(
        frame,
        within,
        small=partial(_add_columns_in_one_task, within=within, columns=columns),
        large=partial(_add_columns_by_lookup, within=within, columns=columns),
        sized_by=sized_by,
    )


def with_overall_ranks(frame: DataFrame, ranks: Sequence[Rank]) -> DataFrame:
    """Add ranks over the whole DataFrame without a global sort of its rows."""
    return _add_columns_by_lookup(frame, [], ranks)


def _filter_specs_by_type(spec_type: type, columns: Sequence[Rank | Total]) -> list:
    return [spec for spec in columns if isinstance(spec, spec_type)]


def _rank_by_window(df: DataFrame, keys: Sequence[str], rank: Rank) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(rank.value.desc_nulls_last())
    min_rank = F.rank().over(window)
    max_rank = count("*").over(window)
    return df.withColumn(
        rank.name, when(rank.value.isNotNull(), (min_rank + max_rank) / 2)
    )


def _rank_by_sorted_arrays(
    df: DataFrame, keys: Sequence[str], ranks: Sequence[Rank]
) -> DataFrame:
    """Compute several ranks over the same groups, avoiding one window sort of the full rows per rank.

    Only the ranked values are sorted. Each row then looks up its value among the distinct values
    and averages the first and last positions of that value's run of ties.
    """
    rank_names = [rank.name for rank in ranks]
    value_columns = [name for name in df.columns if name not in keys]
    groups = (
        df.groupBy(*keys)
        .agg(
            collect_list(
                struct(*value_columns, *[rank.value.alias(rank.name) for rank in ranks])
            ).alias("_rows")
        )
        .withColumns(
            {
                f"_values_{name}": sort_array(col("_rows")[name], asc=False)
                for name in rank_names
            }
        )
        .withColumns(
            {
                f"_ends_{name}": run_end_positions(f"_values_{name}")
                for name in rank_names
            }
        )
        .withColumns(
            {
                f"_values_{name}": items_at(f"_values_{name}", f"_ends_{name}")
                for name in rank_names
            }
        )
    )

    def compute_average_rank(name: str) -> Column:
        run_position = array_position(f"_values_{name}", col(name)).cast("int")
        run_ends = f"_ends_{name}"
        min_rank = or_zero(get(run_ends, run_position - 2)) + 1
        max_rank = get(run_ends, run_position - 1)
        return ((min_rank + max_rank) / 2).alias(name)

    return groups.select("*", inline("_rows")).select(
        *df.columns, *map(compute_average_rank, rank_names)
    )


def _add_columns_in_one_task(
    frame: DataFrame, within: Sequence[str], columns: Sequence[Rank | Total]
) -> DataFrame:
    result = colocate_groups(frame, within)
    ranks = _filter_specs_by_type(Rank, columns)
    for extra_keys in dict.fromkeys(rank.per for rank in ranks):
        keys = [*within, *extra_keys]
        group_ranks = [rank for rank in ranks if rank.per == extra_keys]
        result = (
            _rank_by_sorted_arrays(result, keys, group_ranks)
            if len(group_ranks) > 1
            else _rank_by_window(result, keys, *group_ranks)
        )
    for total in _filter_specs_by_type(Total, columns):
        result = result.withColumn(
            total.name, total.aggregate.over(Window.partitionBy(*within, *total.per))
        )
    return result.select(*frame.columns, *[spec.name for spec in columns])


def _add_columns_by_lookup(
    frame: DataFrame, within: Sequence[str], columns: Sequence[Rank | Total]
) -> DataFrame:
    """Add the columns by joining materialized lookup tables, which Spark broadcasts if their files are small enough."""
    result = frame
    totals = _filter_specs_by_type(Total, columns)
    ranks = _filter_specs_by_type(Rank, columns)
    for extra_keys in dict.fromkeys(total.per for total in totals):
        aggregates = [
            total.aggregate.alias(total.name)
            for total in totals
            if total.per == extra_keys
        ]
        result = join_summary(
            result,
            frame.groupBy(*within, *extra_keys).agg(*aggregates),
            [*within, *extra_keys],
            "left",
        )

    ranked_values = (
        materialize(_rank_distinct_values(frame, within, ranks)) if ranks else None
    )
    for spec_index, rank in enumerate(ranks):
        keys = [*within, *rank.per]
        spec_values = ranked_values.where(col("_number") == spec_index)
        lookup = spec_values.select(*keys, "_value", col("_rank").alias(rank.name))
        result = join_null_safe(
            result, lookup, keys, "left", rank.value == col("_value")
        ).drop("_value")
    return result.select(*frame.columns, *[spec.name for spec in columns])


def _rank_distinct_values(
    frame: DataFrame, within: Sequence[str], ranks: Sequence[Rank]
) -> DataFrame:
    """Rank the distinct values from their frequencies, for all ``ranks`` in one pass."""
    extra_keys = dict.fromkeys(key for rank in ranks for key in rank.per)

    def build_rank_struct(spec_index: int, rank: Rank) -> Column:
        keys = [
            (col(key) if key in rank.per else lit(None)).alias(key)
            for key in extra_keys
        ]
        return struct(
            lit(spec_index).alias("_number"), *keys, rank.value.alias("_value")
        )

    unpivoted = inline(array(*starmap(build_rank_struct, enumerate(ranks))))
    group_keys = [*within, "_number", *extra_keys]
    frequencies = count_frequencies(
        frame.select(*within, unpivoted).dropna(subset="_value"),
        group_keys,
        col("_value"),
    )
    max_rank = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy(desc("_value"))
    )
    return frequencies.select(
        *group_keys, "_value", (max_rank - (col("_rows") - 1) / 2).alias("_rank")
    )
