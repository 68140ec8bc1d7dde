"""Landing zone I/O for documents stored as a tree of small files or in ``game_files`` and ``league_files``.

In the tree layout, league files are under ``league_id=<id>/`` and game-wide files are directly under the root.
"""

import posixpath
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    convert_timezone,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
    xxhash64,
)

from touchline.functions.numbers import or_zero
from touchline.operators.dedupe import first_per_group
from touchline.operators.reshape import union_by_name
from touchline.operators.sizing import repartition_by_text_bytes, repartition_if_small
from touchline.sources.documents import (
    ALL_KINDS,
    FILE_COLUMNS,
    FILE_KEY,
    GAME_KINDS,
    LEAGUE_KINDS,
    DocumentKind,
    is_document_kind,
    newest_first,
    add_path_metadata,
)
from touchline.sources.filesystem import StoragePath, resolve_filesystem
from touchline.sources.tables import Tables
from touchline.sources.tree import list_tree, read_tree

# Output paths come from the data, so restrict them to prevent path traversal and hidden files that scans would skip.
PLAIN_JSON_PATH = r"\A(?:[a-z][a-z0-9_]*+/)*+[a-z][a-z0-9_]*+\.json\z"
_LEAGUE_FOLDER = r"\Aleague_id=(-?[0-9]+)/"


def _existing_file_tables(tables: Tables) -> list[StoragePath]:
    return [
        path
        for path in map(tables.path, ("game_files", "league_files"))
        if path.exists()
    ]


def has_file_tables(folder: StoragePath) -> bool:
    """Return whether ``folder`` contains both the ``game_files`` and ``league_files`` tables."""
    return len(_existing_file_tables(Tables(folder.spark, str(folder)))) == 2


def landing_signature(spark: SparkSession, folder: str) -> int | None:
    """Hash the paths, sizes and modification times of the landed files for change detection."""
    paths = [str(path) for path in _existing_file_tables(Tables(spark, folder))]
    root = StoragePath(spark, str(folder))
    listing = (
        spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        if paths
        else list_tree(root)
    )
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


def read_landed_files(
    spark: SparkSession, folder: str, kinds: Sequence[DocumentKind] = ALL_KINDS
) -> DataFrame:
    """Read the landed files in ``folder`` that may contain documents of the given kinds.

    Reads ``game_files`` and ``league_files`` if either exists; otherwise scans the folder recursively.
    In the tree layout, game-wide documents get a null ``league_id`` regardless of location, and league
    files outside a ``league_id=<id>/`` folder default to league 0.
    """
    tables = Tables(spark, folder)
    if not _existing_file_tables(tables):
        league_id = when(
            ~is_document_kind(*GAME_KINDS).eqNullSafe(True), or_zero("league_id")
        )
        return (
            add_path_metadata(scan_tree(spark, folder))
            .withColumn("league_id", league_id)
            .select(*FILE_COLUMNS)
        )
    dfs = []
    if any(kind in GAME_KINDS for kind in kinds):
        dfs.append(tables.game_files.withColumn("league_id", lit(None).cast("bigint")))
    if any(kind in LEAGUE_KINDS for kind in kinds):
        dfs.append(tables.league_files)
    return union_by_name(dfs).select(*FILE_COLUMNS)


def read_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``csv_extracts`` table in ``folder``, falling back to a recursive scan for CSV files."""
    tables = Tables(spark, folder)
    files = (
        tables.csv_extracts
        if tables.path("csv_extracts").exists()
        else scan_tree(spark, folder, "*.csv")
    )
    return files.select("file_id", *FILE_KEY, "body")


def scan_tree(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Read the matching files under ``folder`` into a files table with one row per file.

    ``fetched_at`` is the file's modification time and ``file_id`` is a hash of its relative path.
    """
    root = StoragePath(spark, str(folder))
    files = read_tree(root, pattern)
    relative_path = substr("path", lit(len(root.absolute().rstrip("/")) + 2))
    modified_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return files.select(
        xxhash64(relative_path).alias("file_id"),
        regexp_extract(relative_path, _LEAGUE_FOLDER, 1)
        .try_cast("bigint")
        .alias("league_id"),
        regexp_replace(relative_path, _LEAGUE_FOLDER, "").alias("path"),
        modified_at.alias("fetched_at"),
        col("content").cast("string").alias("body"),
    )


def append_fetches(files: DataFrame, folder: StoragePath) -> None:
    """Append fetches to the two files tables. Existing rows are kept, so a failed fetch never replaces a valid one."""
    tables = Tables(folder.spark, str(folder))
    is_game_wide = col("league_id").isNull()
    files.where(is_game_wide).drop("league_id").write.parquet(
        str(tables.path("game_files")), mode="append"
    )
    files.where(~is_game_wide).write.parquet(
        str(tables.path("league_files")), mode="append"
    )


def export_file_tree(files: DataFrame, folder: StoragePath) -> int:
    """Write the latest non-empty body per league and path, skipping unsafe paths, and return the file count."""
    exportable = files.where((col("body") != "") & col("path").rlike(PLAIN_JSON_PATH))
    repartitioned = repartition_by_text_bytes(
        repartition_if_small(exportable, FILE_KEY), FILE_KEY, "body", "file_id"
    )
    latest_files = first_per_group(repartitioned, FILE_KEY, newest_first())
    relative_path = concat_ws("/", concat(lit("league_id="), "league_id"), "path")
    return write_files(
        latest_files.select(relative_path.alias("place"), "body"), folder
    )


def write_files(files: DataFrame, folder: StoragePath) -> int:
    """Write each ``body`` as UTF-8 to its relative path (``place``) under ``folder`` and return the file count.

    Writes run on the executors and are idempotent, so task retries are safe.
    """
    root_uri = folder.absolute()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root_uri)
        for batch in batches:
            paths = [
                posixpath.join(base_path, relative_path)
                for relative_path in batch["place"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(parent)
            for path, body in zip(paths, batch["body"]):
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(body.as_buffer())
            yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})

    count = (
        files.select("place", "body")
        .mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
    )
    (folder / "_SUCCESS").write_text("")
    return count or 0
