"""Streaming sources for input tables."""

from math import ceil

from pyspark.sql import DataFrame

from touchline.operators.sizing import input_bytes
from touchline.sources.filesystem import StoragePath
from touchline.sources.tables import Tables

BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 64 * 2**30
MAX_CHUNK_ROWS = 100_000


def read_table_stream(
    tables: Tables,
    name: str,
    staging_dir: StoragePath,
    num_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read a table as a stream, processing its existing data in about ``num_batches`` micro-batches.

    A directory is streamed in place, so files added later are also picked up. A single
    Parquet file is first split into chunks under ``staging_dir``, and is reprocessed in
    full whenever the file is replaced.
    """
    df = tables.read(name)
    table_path = tables.path(name)
    reader = tables.spark.readStream.schema(df.schema)
    if table_path.is_folder():
        batch_bytes = min(ceil(input_bytes(df) / num_batches), MAX_BATCH_BYTES)
        return reader.option(
            "maxBytesPerTrigger", batch_bytes or MAX_BATCH_BYTES
        ).parquet(str(table_path))
    chunks_dir = staging_dir / name / str(table_path.modified_millis())
    if not (chunks_dir / "_SUCCESS").exists():
        rows_per_chunk = min(ceil(df.count() / num_batches), MAX_CHUNK_ROWS)
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_chunk).parquet(
            str(chunks_dir)
        )
    num_files = sum(child.startswith("part-") for child in chunks_dir.children())
    return reader.option(
        "maxFilesPerTrigger", max(ceil(num_files / num_batches), 1)
    ).parquet(str(staging_dir / name / "*"))
