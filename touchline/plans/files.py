"""File-level jobs: validate, scan, archive and unpack JSON, and read and write CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length, lit, md5, octet_length, when

from touchline.functions.json_text import json_item_count
from touchline.functions.text import file_name
from touchline.ingest import extracts
from touchline.ingest.unpack import explode_table_records, write_unpacked
from touchline.operators.reshape import union_by_name
from touchline.sources import csv_files, documents, schemas
from touchline.sources.archive import read_archive, write_archive
from touchline.sources.documents import current_documents
from touchline.sources.landing import read_landed_csv, read_landed_files, scan_tree
from touchline.sources.output import Output
from touchline.sources.schemas import TEXT, Columns
from touchline.sources.tables import Tables

DRAFT_EXPORT = "initial_draft_picks_choices.csv"
DRAFT_EXPORT_COLUMNS: Columns = {
    **schemas.DRAFT_CHOICE_COLUMNS,
    "choice_time": TEXT,
    "entry_name": TEXT,
    "player_last_name": TEXT,
}
TRANSACTIONS_EXPORT = "transactions_transactions.csv"

UNPACKED_KINDS = ("bootstrap", "transactions", "league", "element_status", "choices")


def document_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List every JSON file in the landing directory, valid or not, with the IDs in its path, its size and its MD5."""
    files_df = documents.add_path_metadata(scan_tree(spark, source))
    return files_df.select(
        *documents.FILE_KEY,
        "entry",
        when(documents.is_document_kind(documents.MANAGER_PICKS), col("event")).alias(
            "event"
        ),
        octet_length("body").cast("bigint").alias("byte_count"),
        md5("body").alias("body_md5"),
    )


def tagged_fetches(spark: SparkSession, source: str) -> DataFrame:
    """Return every fetch tagged with its document kind and its player, manager or gameweek."""
    return documents.add_path_metadata(read_landed_files(spark, source)).drop(
        "fetched_at", "body"
    )


def json_shape_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate every fetch and write the full record to the ``outcome=accepted`` or ``outcome=rejected`` partition."""
    files_df = read_landed_files(spark, source)
    source_table = when(col("league_id").isNull(), "game_files").otherwise(
        "league_files"
    )
    outcome = when(documents.is_valid(), "accepted").otherwise("rejected")
    validated_df = documents.validate_files(files_df).select(
        source_table.alias("source_table"),
        *files_df.columns,
        "verdict",
        outcome.alias("outcome"),
    )
    written_df = Output(spark, target).table(
        "checked_documents", validated_df, partition_by=["outcome"]
    )
    return written_df.select("source_table", "file_id", "verdict")


def json_sink(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Archive the latest valid version of every league document and return the archived records."""
    kinds = documents.LEAGUE_KINDS
    current_df = current_documents(read_landed_files(spark, source, kinds), *kinds)
    archived_df = read_archive(
        write_archive(current_df, Output(spark, target), "archive")
    )
    item_count = json_item_count(col("body"), col("kind"))
    return archived_df.select(
        *documents.FILE_KEY, "file_id", "kind", item_count.alias("item_count"), "body"
    )


def json_unpack_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    keys: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    prefix: bool = True,
    kinds: Sequence[str] = UNPACKED_KINDS,
    export_csv: bool = False,
) -> DataFrame:
    """Write one table per top-level key with an inferred schema; return each table's row count and column names.

    Unlike the extract job, this preserves every field in the documents of the given ``kinds``.
    """
    selected_kinds = [documents.KINDS_BY_NAME[name] for name in kinds]
    current_df = current_documents(
        read_landed_files(spark, source, selected_kinds), *selected_kinds
    )
    return write_unpacked(
        explode_table_records(current_df, keys, names, prefix),
        Output(spark, target, export_csv),
    )


def csv_scan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    name: str = DRAFT_EXPORT,
    columns: Columns | None = DRAFT_EXPORT_COLUMNS,
) -> DataFrame:
    """Read all CSV exports called ``name`` into one typed table and quarantine malformed records.

    ``source`` holds a ``csv_extracts`` table or a directory tree of CSV files. With ``columns=None``
    the schema is inferred.
    """
    records_df = csv_files.split_into_records(
        read_landed_csv(spark, source).where(file_name() == name)
    )
    Output(spark, target).table(
        f"quarantine/{name.removesuffix('.csv')}",
        csv_files.rejected_records(records_df),
    )
    return csv_files.parse_records(records_df, columns, keep=["league_id"])


def all_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Union the stored transactions with the CSV exports by name, as their columns differ in order and number."""
    exported_df = csv_scan(
        spark,
        source,
        target,
        TRANSACTIONS_EXPORT,
        {**schemas.TRANSACTION_COLUMNS, "note": TEXT},
    )
    stored_df = Tables(spark, source).league_transactions.drop("fetched_at")
    dfs_by_origin = {"csv": exported_df, "stored": stored_df}
    return union_by_name(
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in dfs_by_origin.items()
    )


def export_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export league members with all columns as CSV for spreadsheets; return the declared columns as read back."""
    entries_df = Tables(spark, source, inspect=True).league_entries
    written_df = Output(spark, target).csv(
        "csv/league_entries", entries_df, skip_empty=True
    )
    return written_df.select(*schemas.TABLE_SCHEMAS["league_entries"])


def export_trades(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    key: str = "offered_entry",
) -> DataFrame:
    """Export trades and offers as CSV with ``key`` as the first column; return the rows read back, with item counts."""
    trades_extract = extracts.TRADES
    trades_df = trades_extract.rows(
        current_documents(
            read_landed_files(spark, source, [trades_extract.kind]), trades_extract.kind
        )
    )
    written_df = Output(spark, target).csv(
        "csv/trades", trades_df.select("league_id", *trades_extract.fields), key=key
    )
    return written_df.withColumn(
        "item_count", json_array_length("items").cast("bigint")
    ).drop("items")
