"""Exact grouped statistics, for one set of keys or for every non-empty subset of them.

Results have a column ``<measure>_<statistic>`` for each statistic, and nulls are ignored.
``statistics`` maps measures to names from ``STATISTICS``. A plain list of names applies to every
non-key column of a supported type. Booleans are treated as 0 and 1.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    sqrt,
    std,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from touchline.functions.numbers import or_zero, sum_or_zero
from touchline.operators.frequencies import quantile, with_running_count
from touchline.operators.sizing import (
    dispatch_by_group_size,
    colocate_groups,
    tasks_for,
)

# These use a fixed-size aggregation buffer regardless of group size.
_BUILTIN_AGGREGATES = {
    "sum": sum_or_zero,
    "max": F.max,
    "min": F.min,
    "count": count,
    "mean": avg,
    "std": std,
}
STATISTICS = (*_BUILTIN_AGGREGATES, "median", "nunique")
DEFAULT_STATISTICS = ("sum", "max", "min", "mean", "median", "nunique", "std")
_TYPE_AGNOSTIC_STATISTICS = ("count", "nunique")

Statistics = Sequence[str] | Mapping[str, Sequence[str]]
_StatisticsByColumn = dict[str, Sequence[str]]


def expand_grouping_sets(
    frame: DataFrame, subsets: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode each row into one row per grouping set, setting the keys outside that set to null.

    ``level`` names the grouping set, e.g. ``entry_event``. A row is excluded from the sets in which it
    has a null key, so a null key in the result always means "not part of this level".
    """
    levels = {"_".join(subset): subset for subset in subsets}
    expanded_df = frame.withColumn("level", explode(lit(list(levels))))
    for key in dict.fromkeys(key for subset in subsets for key in subset):
        is_grouping_key = col("level").isin(
            [level for level, subset in levels.items() if key in subset]
        )
        expanded_df = expanded_df.where(~is_grouping_key | col(key).isNotNull())
        # Leave keys shared by all grouping sets unchanged so that Spark preserves the known partitioning.
        if not all(key in subset for subset in subsets):
            expanded_df = expanded_df.withColumn(key, when(is_grouping_key, col(key)))
    return expanded_df


def all_subsets(keys: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(1, len(keys) + 1)
        for subset in combinations(keys, size)
    ]


def sum_subsets(
    frame: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    within: Sequence[str] = (),
    subsets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Sum ``measures`` over ``subsets`` of ``keys`` (default: all non-empty ones), always grouping by ``within``."""
    sums = [sum_or_zero(measure).alias(measure) for measure in measures]
    return (
        expand_grouping_sets(frame, subsets or all_subsets(keys))
        .groupBy("level", *within, *keys)
        .agg(*sums)
    )


def describe(
    frame: DataFrame,
    keys: Sequence[str],
    statistics: Statistics = DEFAULT_STATISTICS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested statistics for each group.

    Medians and distinct counts use sorted arrays for normal-sized groups and a single frequency
    table for oversized groups. If the skew is limited to certain keys, pass a table of just those
    key columns as ``sized_by`` to count it instead of ``frame``.
    """
    frame, wanted = _prepare_measures(frame, keys, statistics)
    if all(stat in _BUILTIN_AGGREGATES for stats in wanted.values() for stat in stats):
        return frame.groupBy(*keys).agg(
            *_build_statistic_columns(wanted, _BUILTIN_AGGREGATES)
        )

    def describe_large_groups(df: DataFrame) -> DataFrame:
        return _describe_from_frequencies(
            *_build_frequency_table(df, keys, wanted), keys, wanted
        )

    describe_small_groups = partial(
        _describe_from_sorted_values, keys=keys, wanted=wanted
    )
    sizing_keys = keys if sized_by is None else sized_by.columns
    return dispatch_by_group_size(
        frame, sizing_keys, describe_small_groups, describe_large_groups, sized_by
    )


def describe_subsets(
    frame: DataFrame,
    keys: Sequence[str],
    statistics: Statistics = DEFAULT_STATISTICS,
    within: Sequence[str] = (),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute statistics for every non-empty subset of ``keys``, always grouping by ``within``.

    Frequencies are computed once for the full key combination, which should not be nearly unique. They
    are partitioned by value before being expanded into grouping sets, so the expanded rows are summed
    without another shuffle. The task count accounts for the expansion. If ``frame`` is expensive to
    count, set ``sized_by`` to a cheap table with at least as many rows.
    """
    frame, wanted = _prepare_measures(frame, [*within, *keys], statistics)
    frequency_df, value_columns = _build_frequency_table(
        frame, [*within, *keys], wanted
    )
    group_keys = ["level", *within, *keys]
    value_keys = ["_measure", *dict.fromkeys(value_columns.values())]
    subsets = all_subsets(keys)
    tasks = tasks_for(
        frame if sized_by is None else sized_by, row_weight=len(wanted) * len(subsets)
    )
    expanded_df = expand_grouping_sets(
        frequency_df.repartition(tasks, *within, *value_keys), subsets
    )
    return _describe_from_frequencies(
        expanded_df.groupBy(*group_keys, *value_keys).agg(
            F.sum("_rows").alias("_rows")
        ),
        value_columns,
        group_keys,
        wanted,
    )


def describe_single_rows(
    frame: DataFrame, keys: Sequence[str], statistics: Statistics = DEFAULT_STATISTICS
) -> DataFrame:
    """Return the same result as :func:`describe` without aggregating. Rows must be unique on ``keys``."""
    frame, wanted = _prepare_measures(frame, keys, statistics)
    single_row_functions = {
        "sum": or_zero,
        **dict.fromkeys(["max", "min"], col),
        **dict.fromkeys(["mean", "median"], lambda name: col(name).cast("double")),
        **dict.fromkeys(
            ["count", "nunique"], lambda name: isnotnull(name).cast("bigint")
        ),
        "std": lambda _: lit(None).cast("double"),
    }
    return frame.select(*keys, *_build_statistic_columns(wanted, single_row_functions))


def _prepare_measures(
    frame: DataFrame, keys: Sequence[str], statistics: Statistics
) -> tuple[DataFrame, _StatisticsByColumn]:
    column_types = {field.name: field.dataType for field in frame.schema}
    if isinstance(statistics, Mapping):
        wanted, stat_names = statistics, {
            stat for stats in statistics.values() for stat in stats
        }
    else:
        type_agnostic_stats = [
            name for name in statistics if name in _TYPE_AGNOSTIC_STATISTICS
        ]
        stat_names = set(statistics)
        wanted = {
            name: (
                statistics
                if isinstance(data_type, (NumericType, BooleanType))
                else type_agnostic_stats
            )
            for name, data_type in column_types.items()
            if name not in keys
        }
    if unknown := sorted(stat_names - set(STATISTICS)):
        raise ValueError(
            f"Unknown statistic(s) {', '.join(unknown)}; choose from {', '.join(STATISTICS)}."
        )
    wanted = {name: stats for name, stats in wanted.items() if stats}
    if not wanted or not wanted.keys().isdisjoint(keys):
        raise ValueError("Describe at least one column, and none that is a key.")
    boolean_casts = {
        name: col(name).cast("int")
        for name in wanted
        if isinstance(column_types[name], BooleanType)
    }
    return frame.withColumns(boolean_casts) if boolean_casts else frame, wanted


def _get_output_names(wanted: _StatisticsByColumn) -> list[str]:
    return [f"{name}_{stat}" for name, stats in wanted.items() for stat in stats]


def _build_statistic_columns(
    wanted: _StatisticsByColumn, functions: Mapping[str, Callable[[str], Column]]
) -> list[Column]:
    """Build a column for each requested statistic that ``functions`` supports."""
    return [
        functions[stat](name).alias(f"{name}_{stat}")
        for name, stats in wanted.items()
        for stat in stats
        if stat in functions
    ]


def _median_of_sorted(sorted_values: str) -> Column:
    size = F.size(sorted_values)
    low = get(sorted_values, shiftright(size - 1, 1))
    high = get(sorted_values, shiftright(size, 1))
    return low / 2 + high / 2


def _count_distinct_elements(values: str) -> Column:
    return F.size(array_distinct(values)).cast("bigint")


def _describe_from_sorted_values(
    frame: DataFrame, keys: Sequence[str], wanted: _StatisticsByColumn
) -> DataFrame:
    """Compute statistics using a sorted array of each group's values.

    Raw rows are shuffled because, for small groups, they are narrower than partial aggregation buffers.
    """
    sorted_arrays = [sort_array(collect_list(name)).alias(name) for name in wanted]
    grouped_df = (
        colocate_groups(frame, keys)
        .groupBy(*keys)
        .agg(*_build_statistic_columns(wanted, _BUILTIN_AGGREGATES), *sorted_arrays)
    )
    array_stats = _build_statistic_columns(
        wanted, {"median": _median_of_sorted, "nunique": _count_distinct_elements}
    )
    return grouped_df.select("*", *array_stats).select(
        *keys, *_get_output_names(wanted)
    )


def _build_frequency_table(
    frame: DataFrame, keys: Sequence[str], wanted: _StatisticsByColumn
) -> tuple[DataFrame, dict[str, str]]:
    """Return one frequency table for all measures, and a map from measure to value column (one per data type)."""
    measure_types = {name: frame.schema[name].dataType for name in wanted}
    column_by_type = {
        data_type: f"_value_{index}"
        for index, data_type in enumerate(dict.fromkeys(measure_types.values()))
    }

    def build_measure_struct(name: str) -> Column:
        values = {
            column: (
                col(name)
                if data_type == measure_types[name]
                else lit(None).cast(data_type)
            )
            for data_type, column in column_by_type.items()
        }
        fields = {"_measure": lit(name), "_is_filled": isnotnull(name), **values}
        return struct(*[field.alias(alias) for alias, field in fields.items()])

    unpivoted_df = frame.select(
        *keys, inline(array(*map(build_measure_struct, wanted)))
    )
    frequency_df = unpivoted_df.groupBy(
        *keys, "_measure", *column_by_type.values()
    ).agg(count_if("_is_filled").alias("_rows"))
    return frequency_df, {
        name: column_by_type[data_type] for name, data_type in measure_types.items()
    }


def _describe_from_frequencies(
    frequency_df: DataFrame,
    value_columns: Mapping[str, str],
    keys: Sequence[str],
    wanted: _StatisticsByColumn,
) -> DataFrame:
    """Aggregate all measures in one pass over their frequency table, then pivot to one row per group."""

    def get_measures_requesting(*statistics: str) -> list[str]:
        return [
            name
            for name, stats in wanted.items()
            if not set(stats).isdisjoint(statistics)
        ]

    measure = col("_measure")
    value = col("_value")
    frequency = col("_rows")
    numeric_columns = [
        col(value_columns[name]).cast("double")
        for name in get_measures_requesting("mean", "std", "median")
    ]
    numeric_value = coalesce(*numeric_columns, lit(None).cast("double"))
    measure_stats = [(name, stat) for name, stats in wanted.items() for stat in stats]
    agg_specs = {
        f"{value_columns[name]}_{stat}": (value_columns[name], stat)
        for name, stat in measure_stats
    }

    # Only median and std need individual values. Pre-aggregate the other measures before any sort.
    def weighted_sum(column: str) -> Column:
        return F.sum(
            when(measure.isin(get_measures_requesting("sum")), col(column) * frequency)
        )

    partial_functions = {
        "sum": weighted_sum,
        "max": F.max,
        "min": F.min,
        "nunique": count,
    }
    partial_aggs = [
        partial_functions[stat](column).alias(alias)
        for alias, (column, stat) in agg_specs.items()
        if stat in partial_functions
    ]
    value_key = when(
        measure.isin(get_measures_requesting("median", "std")), numeric_value
    ).alias("_value")
    totals = F.sum(frequency).alias("_rows"), F.sum(numeric_value * frequency).alias(
        "_mass"
    )
    partial_df = with_running_count(
        frequency_df.groupBy(*keys, measure, value_key).agg(*totals, *partial_aggs),
        [*keys, "_measure"],
    )

    value_count = F.sum(frequency)
    value_sum = F.sum("_mass")
    measure_window = Window.partitionBy(*keys, measure)
    partial_df = partial_df.withColumn(
        "_mean",
        try_divide(value_sum.over(measure_window), value_count.over(measure_window)),
    )
    final_functions = {
        "sum": sum_or_zero,
        "max": F.max,
        "min": F.min,
        "nunique": F.sum,
        "count": lambda _: value_count,
        "mean": lambda _: try_divide(value_sum, value_count),
        "std": lambda _: sqrt(
            try_divide(F.sum((value - col("_mean")) ** 2 * frequency), value_count - 1)
        ),
        "median": lambda _: quantile(0.5),
    }
    final_aggs = [
        final_functions[stat](alias).alias(alias)
        for alias, (_, stat) in agg_specs.items()
    ]
    pivot_aggs = [
        F.max(when(measure == name, col(f"{value_columns[name]}_{stat}")))
        for name, stat in measure_stats
    ]
    return (
        partial_df.groupBy(*keys, measure)
        .agg(*final_aggs)
        .groupBy(*keys)
        .agg(*pivot_aggs)
        .toDF(*keys, *_get_output_names(wanted))
    )
