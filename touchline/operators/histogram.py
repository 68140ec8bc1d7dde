"""Equal-width histograms of integer values, one per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    cbrt,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from touchline.functions.numbers import or_zero
from touchline.operators.frequencies import (
    count_frequencies,
    quantile,
    with_running_count,
)

# Prevents floating-point error from rounding an integer bin count up to an extra bin.
_ROUNDING_SLACK = 1e-9


def _estimate_bin_count(window: WindowSpec) -> Column:
    """Return the larger of the bin counts from Sturges' rule and the Freedman-Diaconis rule."""
    q1, q3 = (
        quantile(probability, lambda value: F.min(value).over(window))
        for probability in (0.25, 0.75)
    )
    freedman_diaconis = try_divide(col("_range") * cbrt("_size"), 2 * (q3 - q1))
    return ceil(greatest(log2("_size") + 1, freedman_diaconis) - _ROUNDING_SLACK)


def histogram(
    df: DataFrame, value_column: str, within: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Return one row per group and one-based ``bin``, with ``lower_edge``, ``upper_edge`` and ``frequency``.

    Bins span the group's range, empty ones included, and the last includes the maximum. A group
    with a single distinct value gets one bin of width 1 around it. If ``bins`` is omitted, the bin
    count is estimated per group. Only the count of each distinct value is shuffled.
    """
    if bins is not None and bins < 1:
        raise ValueError("A histogram needs at least one bin.")
    window = Window.partitionBy(*within)
    frequencies = count_frequencies(
        df.dropna(subset=value_column), within, col(value_column).cast("bigint")
    )
    min_value = F.min("_value").over(window)
    max_value = F.max("_value").over(window)
    running_counts = with_running_count(frequencies, within).withColumns(
        {"_low": min_value, "_range": max_value - min_value}
    )
    lower_bound = col("_low")
    value_range = col("_range")
    bin_count = col("_bins")
    bin_count_expr = when(value_range == 0, 1).otherwise(
        _estimate_bin_count(window) if bins is None else lit(bins)
    )
    # Integer division puts a value that lies exactly on an edge into the upper bin.
    bin_index = call_function(
        "div", (col("_value") - lower_bound) * bin_count, greatest(value_range, lit(1))
    )
    group_columns = [*within, "_low", "_range", "_bins"]
    binned = (
        running_counts.withColumn("_bins", bin_count_expr.cast("int"))
        .groupBy(
            *group_columns, least(bin_index + 1, bin_count).cast("int").alias("bin")
        )
        .agg(F.sum("_rows").alias("frequency"))
        .groupBy(*group_columns)
        .agg(
            map_from_entries(collect_list(struct("bin", "frequency"))).alias("_filled")
        )
    )

    def compute_edge(index: Column) -> Column:
        return lower_bound + when(value_range == 0, index - 0.5).otherwise(
            index * value_range / bin_count
        )

    return binned.withColumn("bin", explode(sequence(lit(1), bin_count))).select(
        *within,
        "bin",
        compute_edge(col("bin") - 1).alias("lower_edge"),
        compute_edge(col("bin")).alias("upper_edge"),
        or_zero(try_element_at("_filled", col("bin"))).alias("frequency"),
    )
