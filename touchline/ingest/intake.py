"""Ingest landed files in a single pass, writing the quarantine and any number of raw tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from touchline.ingest.extracts import Extract
from touchline.operators.reshape import union_by_name
from touchline.operators.sizing import repartition_by_text_bytes
from touchline.runtime import materialize, run_concurrently
from touchline.sources.documents import (
    FILE_KEY,
    DocumentKind,
    drop_superseded,
    is_valid,
    rejected,
    validate_files,
)
from touchline.sources.output import Output


class IngestBatch:
    """Landed files of the given ``kinds`` (default: all), validated once and partitioned by kind.

    ``current`` holds the latest valid file per ``key``, and ``failed`` holds every invalid fetch.
    Both are materialized in the shared folder and partitioned by kind, so each derived table reads
    only its own documents. Rows are sorted by gameweek within each file, and the tables inherit
    that order, which enables Parquet data skipping when a reader filters by gameweek.
    """

    def __init__(
        self,
        files: DataFrame,
        kinds: Sequence[DocumentKind] | None = None,
        key: Sequence[str] = FILE_KEY,
    ):
        kind = col("document")
        validated = repartition_by_text_bytes(
            validate_files(files, kinds), key, "body", "file_id"
        )
        deduped = drop_superseded(validated, key).withColumn(
            "document", when(is_valid(), kind)
        )
        partitioned = materialize(
            deduped.sortWithinPartitions("document", "event"),
            ["document"],
            compression="zstd",
        )
        self.current = partitioned.where(kind.isNotNull())
        self.failed = rejected(partitioned.where(kind.isNull()))

    def write(
        self,
        output: Output,
        subject: str,
        extracts: Sequence[Extract] = (),
        *extra_actions: Callable[[], object],
    ) -> dict[Extract, DataFrame]:
        """Write ``quarantine/<subject>`` and each raw table, and run ``extra_actions``, all concurrently.

        Tables are named ``<name>.parquet``, so the output folder can be used as input for analysis.
        """

        def write_table(extract: Extract) -> DataFrame:
            return output.table(f"{extract.name}.parquet", extract.rows(self.current))

        table_writes = [partial(write_table, extract) for extract in extracts]
        write_quarantine = partial(output.parquet, f"quarantine/{subject}", self.failed)
        return dict(
            zip(
                extracts,
                run_concurrently(
                    output.spark, [*table_writes, write_quarantine, *extra_actions]
                ),
            )
        )


def count_extracted_rows(tables_by_extract: dict[Extract, DataFrame]) -> DataFrame:
    """Count the rows written and the files that produced them, per file kind, JSON key and league."""

    def select_provenance(extract: Extract, table: DataFrame) -> DataFrame:
        league_id = (
            col("league_id")
            if "league_id" in table.columns
            else lit(None).cast("bigint")
        )
        return table.select(
            lit(extract.kind.pattern()).alias("file_name"),
            lit(extract.key).alias("json_key"),
            league_id.alias("league_id"),
            "item_number",
        )

    return (
        union_by_name(
            select_provenance(extract, table)
            for extract, table in tables_by_extract.items()
        )
        .groupBy("file_name", "json_key", "league_id")
        .agg(
            count("*").alias("row_count"),
            count_if(col("item_number") == 1).alias("file_count"),
        )
    )
