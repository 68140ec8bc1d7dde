"""A merge-on-read Parquet table that supports atomic upserts by key without a full rewrite.

Each write goes to a versioned subfolder and becomes visible only once its commit marker exists, so
readers never see a partial write. A *full* version is a snapshot of the whole table. A *patch*
contains all current rows for the keys it modifies, so an update writes only the delta. Readers merge
the latest full version with subsequent patches. Files are sorted by key, and compacted versions are
also range-partitioned by key, so reads that filter on the key can skip most of the data.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, rank, split_part
from pyspark.sql.types import StructType

from touchline.operators.joins import overwrite_by_key
from touchline.sources.filesystem import StoragePath

COMMIT_MARKER = "_COMMITTED"
KEY_FILE = "_KEY"
# Optional boolean column. A row where it is true marks its key as deleted.
TOMBSTONE_COLUMN = "_deleted"
MAX_PATCHES = 32
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-(full|patch)")


class Version(NamedTuple):
    number: int
    is_full: bool

    @property
    def folder_name(self) -> str:
        return f"v{self.number:010d}-{'full' if self.is_full else 'patch'}"


class KeyedTable:
    """A versioned table stored in ``folder``. Each key may have a few rows. Concurrent writers are not supported.

    Superseded versions are retained for active readers; expire them with the storage system's own tools.
    With ``insert_only``, the writer must never write a key twice, which lets reads skip deduplication across versions.
    """

    def __init__(
        self,
        folder: StoragePath,
        key: Sequence[str],
        schema: StructType | None = None,
        max_patches: int = MAX_PATCHES,
        insert_only: bool = False,
    ):
        self.folder = folder
        self.key = list(key)
        self.schema = schema
        self.max_patches = max_patches
        self.insert_only = insert_only

    @classmethod
    def open(cls, folder: StoragePath) -> Self:
        """Open an existing table using its stored key columns."""
        versions = cls(folder, key=[]).versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written to {folder}.")
        return cls(
            folder,
            json.loads((folder / versions[-1].folder_name / KEY_FILE).read_text()),
        )

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current table, oldest first."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.folder.children())
        )
        active_versions = []
        for version in sorted(
            (Version(int(match[1]), match[2] == "full") for match in matches),
            reverse=True,
        ):
            if (self.folder / version.folder_name / COMMIT_MARKER).exists():
                active_versions.insert(0, version)
                if version.is_full:
                    break
        return active_versions

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 before the first write."""
        versions = self.versions()
        return versions[-1].number if versions else -1

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self._current_rows()
        return (
            df.where(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def patched_since(self, version_number: int) -> DataFrame | None:
        """Read the patches after ``version_number``. Return None if there are none or a newer full version exists."""
        newer_versions = [
            version for version in self.versions() if version.number > version_number
        ]
        return (
            self._load(newer_versions)
            if newer_versions and not newer_versions[0].is_full
            else None
        )

    def write_full(self, df: DataFrame, version_number: int | None = None) -> DataFrame:
        """Overwrite the table with ``df`` as ``version_number`` (default: next version) and return the written rows."""
        return self._commit(df, Version(self._next_or(version_number), is_full=True))

    def write_patch(
        self, df: DataFrame, version_number: int | None = None
    ) -> DataFrame:
        """Replace all rows for each key in ``df`` and return the written rows."""
        written_df = self._commit(
            df, Version(self._next_or(version_number), is_full=False)
        )
        self.compact(self.max_patches)
        return written_df

    def compact(self, max_patches: int = 0) -> None:
        """Compact the table into a full version if it has more than ``max_patches`` patches."""
        patches = [version for version in self.versions() if not version.is_full]
        if len(patches) > max_patches:
            self._commit(
                self._current_rows().repartitionByRange(*self.key),
                Version(patches[-1].number, is_full=True),
            )

    def _next_or(self, version_number: int | None) -> int:
        return self.last_number() + 1 if version_number is None else version_number

    def _commit(self, df: DataFrame, version: Version) -> DataFrame:
        folder = self.folder / version.folder_name
        if (folder / COMMIT_MARKER).exists():
            raise FileExistsError(f"{folder} is already committed.")
        df.sortWithinPartitions(*self.key).write.mode("overwrite").parquet(str(folder))
        (folder / KEY_FILE).write_text(json.dumps(self.key))
        (folder / COMMIT_MARKER).write_text("")
        self.schema = self.schema or df.schema
        return self.folder.spark.read.schema(df.schema).parquet(str(folder))

    def _current_rows(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.folder}.")
            return self.folder.spark.createDataFrame([], self.schema)
        if self.insert_only or not versions[0].is_full:
            return self._newest_per_key(versions)
        base_df = self._load(versions[:1])
        patches = versions[1:]
        return (
            overwrite_by_key(base_df, self._newest_per_key(patches), self.key)
            if patches
            else base_df
        )

    def _load(self, versions: list[Version]) -> DataFrame:
        paths = [str(self.folder / version.folder_name) for version in versions]
        self.schema = self.schema or self.folder.spark.read.parquet(paths[0]).schema
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _newest_per_key(self, patches: list[Version]) -> DataFrame:
        df = self._load(patches)
        if self.insert_only or len(patches) == 1:
            return df
        folder_name = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        ranked_df = df.withColumn("_version", folder_name).withColumn(
            "_age", version_rank
        )
        return ranked_df.where(col("_age") == 1).drop("_version", "_age")
