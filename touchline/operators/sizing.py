"""Select join, partitioning and aggregation strategies based on input size and group skew."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, pmod

from touchline.operators.joins import join_null_safe
from touchline.runtime import materialize

Transform = Callable[[DataFrame], DataFrame]

SMALL_INPUT_BYTES = 10 * 2**20
SPREAD_BYTES_PER_TASK = 64 * 2**10
TEXT_BYTES_PER_TASK = 32 * 2**20
ROWS_PER_TASK = 500_000
_KEY_BUCKETS = 4096

MAX_GROUP_ROWS_SETTING = "spark.touchline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
MAX_BROADCAST_KEYS = 10_000


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` from plan statistics, without triggering a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its source files are small; otherwise return it unchanged.

    Spark overestimates the size of a join of small tables, and would shuffle the large side before
    seeing the actual size. Use only for lookups that are about as large as their input.
    """
    return (
        broadcast(lookup_df)
        if input_bytes(lookup_df) <= SMALL_INPUT_BYTES
        else lookup_df
    )


def repartition_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work; return larger input unchanged.

    A few megabytes of Parquet are read by one task, yet can hold a million rows. Partitioning by the
    keys of the next aggregation replaces that aggregation's shuffle.
    """
    size_bytes = input_bytes(df)
    tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // SPREAD_BYTES_PER_TASK,
    )
    return (
        df.repartition(tasks, *keys)
        if size_bytes <= SMALL_INPUT_BYTES and tasks > 1
        else df
    )


def colocate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition so that each group is in one partition. Use only when group sizes are bounded or checked."""
    repartitioned_df = repartition_if_small(df, keys)
    return df.repartition(*keys) if repartitioned_df is df else repartitioned_df


def tasks_for(table: DataFrame, row_weight: int | Column = 1) -> int:
    """Return a task count that uses all cores, with at most about ``ROWS_PER_TASK`` rows each. Triggers a job.

    Spark sizes its tasks by compressed bytes, and a pick row compresses to under two bytes. Use
    ``row_weight`` to weight rows that will be exploded or that represent many rows.
    """
    row_count = table.agg(F.sum(lit(row_weight))).first()[0] or 0
    return max(
        table.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count / ROWS_PER_TASK),
    )


def repartition_by_row_count(
    table: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition a stored table by ``keys``, scaling the partition count with the row count.

    Group sizes must be bounded. Counts the table unless ``tasks`` is given.
    """
    return table.repartition(tasks or tasks_for(table), *keys)


def repartition_by_text_bytes(
    df: DataFrame, keys: Sequence[str], text: str, id_column: str
) -> DataFrame:
    """Repartition by ``keys`` so that each task holds about ``TEXT_BYTES_PER_TASK`` of the column ``text``.

    Spark sizes its tasks by compressed bytes, and documents can decompress to many times that. If a hot key
    would overload a task, partition by ``id_column`` instead, so rows can be reduced before the shuffle by key.
    """
    buckets_df = df.groupBy(pmod(F.hash(*keys), lit(_KEY_BUCKETS))).agg(
        F.sum(octet_length(text)).alias("size")
    )
    total_bytes, max_bucket_bytes = buckets_df.agg(F.sum("size"), F.max("size")).first()
    if (total_bytes or 0) <= TEXT_BYTES_PER_TASK:
        return df
    tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / TEXT_BYTES_PER_TASK),
    )
    has_hot_key = max_bucket_bytes - total_bytes / _KEY_BUCKETS > TEXT_BYTES_PER_TASK
    return df.repartition(tasks, *([id_column] if has_hot_key else keys))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    sized_by: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Send ordinary groups through ``small`` and oversized ones through ``large``, and unite the results.

    ``small`` may put a whole group in one task, which is the cheapest way for nearly all leagues.
    ``large`` must give the same result without doing so. One count per group decides.

    If ``frame`` is costly to compute, pass a plain table whose groups are at least as large as
    ``sized_by``. It is counted instead, and ``frame`` is computed only once. Rows that hold
    arrays can be made to count ``row_weight`` times.
    """
    counts_df = (
        (df if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    hot_keys_df = counts_df.where(
        col("_rows") * row_weight > get_max_group_rows(df.sparkSession)
    ).select(*keys)
    hot_keys = hot_keys_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if hot_keys.num_rows == 0:
        return small(df)
    can_broadcast = hot_keys.num_rows <= MAX_BROADCAST_KEYS
    hot_keys_df = (
        broadcast(df.sparkSession.createDataFrame(hot_keys))
        if can_broadcast
        else materialize(hot_keys_df)
    )
    if sized_by is not None:
        df = materialize(df)
    small_result_df = small(join_null_safe(df, hot_keys_df, keys, "left_anti"))
    return small_result_df.unionByName(
        large(join_null_safe(df, hot_keys_df, keys, "left_semi"))
    )
