"""Read and write part files on shared storage, along with the manifest that lists them."""

import posixpath
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.frames import get_shuffle_partitions
from touchline.runtime import new_work_folder
from touchline.sources.filesystem import StoragePath, resolve_filesystem

MANIFEST = "_manifest"


class CorruptDataError(ValueError):
    """Stored data does not match its checksum."""


def prepare_output_folder(spark: SparkSession, folder: str | None, label: str) -> str:
    """Return the absolute path of an empty output folder: ``folder`` if given, else a new one in the shared folder."""
    path = StoragePath(spark, str(folder)) if folder else new_work_folder(spark, label)
    if path.children():
        raise FileExistsError(f"{path} is not empty; choose a new folder.")
    return path.absolute()


def write_atomic(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically by writing to a temporary path and renaming it."""
    fs, base_path = resolve_filesystem(folder)
    temp_path = posixpath.join(base_path, f".{name}.{uuid.uuid4().hex}")
    fs.create_dir(base_path)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, posixpath.join(base_path, name))


def write_part(folder: str, part_index: int, suffix: str, content: bytes) -> str:
    """Write a part file for the current task and return its name, which is stable across task retries."""
    name = f"part-{TaskContext.get().partitionId():07d}-{part_index:05d}{suffix}"
    write_atomic(folder, name, content)
    return name


def read_part(folder: str, name: str) -> bytes:
    fs, base_path = resolve_filesystem(folder)
    with fs.open_input_stream(
        posixpath.join(base_path, name), compression=None
    ) as stream:
        return stream.read()


def write_manifest(files: DataFrame, folder: str) -> None:
    """Write the manifest, one row per file. Readers rely on it, so a folder without one is an incomplete write."""
    files.write.parquet(f"{folder}/{MANIFEST}/files")


def read_manifest(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Return the manifest, range-partitioned by file to balance tasks, and the folder's absolute path."""
    root = StoragePath(spark, str(folder)).absolute()
    return (
        spark.read.parquet(f"{root}/{MANIFEST}/files").repartitionByRange(
            get_shuffle_partitions(spark), "file"
        ),
        root,
    )
