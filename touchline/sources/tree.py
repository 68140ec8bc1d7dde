"""Distributed listing and reading of directory trees with many small files.

Spark's ``binaryFile`` source keeps every file status on the driver. This module instead builds the
listing as a DataFrame, breadth-first. The output matches ``binaryFile``: hidden and empty files
are skipped. Storage that PyArrow cannot access falls back to ``binaryFile``.
"""

import os
import posixpath
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_millis

from touchline.functions.numbers import sum_or_zero
from touchline.operators.reshape import union_by_name
from touchline.operators.sizing import TEXT_BYTES_PER_TASK
from touchline.runtime import materialize
from touchline.sources.filesystem import StoragePath, resolve_filesystem

PATHS_PER_TASK = 20_000
BATCH_PATHS = 4096
BATCH_BYTES = 4 * 2**20

_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "place": pa.string(),
        "millis": pa.int64(),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_SPARK_SCHEMA = "place string, millis bigint, length bigint, is_folder boolean"


def list_tree(root: StoragePath, pattern: str = "*") -> DataFrame:
    """List the ``path``, ``modificationTime`` and ``length`` of each file whose name matches the glob ``pattern``."""
    if not _is_arrow_accessible(root):
        return _read_binary_files(root, pattern).drop("content")
    return _as_binary_files(_walk(root, pattern), root)


def read_tree(root: StoragePath, pattern: str = "*") -> DataFrame:
    """Return the same rows as :func:`list_tree`, plus each file's ``content``."""
    if not _is_arrow_accessible(root):
        return _read_binary_files(root, pattern)
    root_uri = root.absolute()
    files = _walk(root, pattern)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, relative_path in enumerate(batch["place"].to_pylist(), 1):
                with filesystem.open_input_file(
                    posixpath.join(base_path, relative_path)
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or rows_read == batch.num_rows:
                    columns = [
                        *batch[rows_read - len(contents) : rows_read].columns,
                        pa.array(contents, pa.binary()),
                    ]
                    yield pa.record_batch(columns, [*batch.schema.names, "content"])
                    contents, buffered_bytes = [], 0

    file_count, total_bytes = files.agg(F.count("*"), sum_or_zero("length")).first()
    repartitioned = files.repartition(
        max(_tasks(root, file_count), ceil(total_bytes / TEXT_BYTES_PER_TASK)), "place"
    )
    return _as_binary_files(
        repartitioned.mapInArrow(
            read_partition, f"{_ENTRY_SPARK_SCHEMA}, content binary"
        ),
        root,
        "content",
    )


def _is_arrow_accessible(root: StoragePath) -> bool:
    root_uri = root.absolute()
    if root_uri.partition(":")[0] not in _SCHEMES:
        return False
    try:
        filesystem, base_path = resolve_filesystem(root_uri)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _read_binary_files(root: StoragePath, pattern: str) -> DataFrame:
    return root.spark.read.load(
        str(root), "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def _as_binary_files(
    files: DataFrame, root: StoragePath, *extra_cols: str
) -> DataFrame:
    path = concat(lit(root.absolute().rstrip("/") + "/"), "place")
    return files.select(
        path.alias("path"),
        timestamp_millis("millis").alias("modificationTime"),
        "length",
        *extra_cols,
    )


def _tasks(root: StoragePath, path_count: int) -> int:
    return max(
        1,
        min(path_count, root.spark.sparkContext.defaultParallelism),
        ceil(path_count / PATHS_PER_TASK),
    )


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _iter_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(name, mtime_ms, length, is_folder)`` for each entry in ``folder``. Local listings are streamed."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_dir() or entry.is_file():
                    yield entry.name, entry.stat().st_mtime_ns // 10**6, entry.stat().st_size, entry.is_dir()
    else:
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, (
                info.mtime_ns or 0
            ) // 10**6, info.size or 0, info.type == fs.FileType.Directory


def _walk(root: StoragePath, pattern: str) -> DataFrame:
    """List the matching files breadth-first. The ``place`` column holds each path relative to ``root``."""
    root_uri = root.absolute()

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        entries = (
            (posixpath.join(relative_path, name), mtime_ms, length, is_folder)
            for batch in batches
            for relative_path in batch["place"].to_pylist()
            for name, mtime_ms, length, is_folder in _iter_entries(
                filesystem, posixpath.join(base_path, relative_path)
            )
            if not _is_hidden(name)
            and (is_folder or (length > 0 and fnmatchcase(name, pattern)))
        )
        while rows := list(islice(entries, BATCH_PATHS)):
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=_ENTRY_ARROW_SCHEMA
            )

    folders = root.spark.range(1, numPartitions=1).select(lit("").alias("place"))
    count = 1
    levels = []
    while count:
        level = materialize(
            folders.repartition(_tasks(root, count), "place").mapInArrow(
                list_children, _ENTRY_SPARK_SCHEMA
            )
        )
        levels.append(level.where(~col("is_folder")))
        folders = level.where("is_folder").select("place")
        count = folders.count()
    return union_by_name(levels)
