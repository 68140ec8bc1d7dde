"""Spark session configuration, the shared work folder, and materialization and caching helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.filesystem import StoragePath

T = TypeVar("T")

CONCURRENT_JOBS = 20

# These settings do not affect results; they let Spark handle skewed keys and plan many small jobs quickly.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_paths: ContextVar[list[StoragePath] | None] = ContextVar(
    "scratch", default=None
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    tune_local_shuffle_partitions(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_local_shuffle_partitions(spark: SparkSession) -> None:
    """Use one shuffle partition per core in local mode, unless the count is explicitly configured.

    With Spark's default of 200, every streaming query would commit 200 state stores per micro-batch.
    """
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a unique path inside the shared folder."""
    return (
        StoragePath(spark, get_shared_folder(spark))
        / "touchline"
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(
    frame: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics so that later joins broadcast the result only if it is small. The table is deleted when
    the enclosing ``scratch_tables`` block exits, or on application exit if there is none.
    """
    spark = frame.sparkSession
    folder = new_work_folder(spark, "step")
    frame.write.partitionBy(*partition_by).parquet(str(folder), compression=compression)
    if (cleanup_paths := _scratch_paths.get()) is None:
        folder.discard_on_exit()
    else:
        cleanup_paths.append(folder)
    return spark.read.schema(frame.schema).parquet(str(folder))


@contextmanager
def scratch_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized inside the block. Intended for recurring work."""
    cleanup_paths: list[StoragePath] = []
    token = _scratch_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for folder in cleanup_paths:
            folder.discard()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across jobs and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
