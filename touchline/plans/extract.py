"""Jobs that extract landed documents into raw tables, for all subjects or one at a time.

Each run quarantines the failed fetches of its documents, selects the latest valid file per league
and path, and overwrites its output tables. ``source`` holds the files tables or a directory tree of files.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.ingest import extracts
from touchline.ingest.extracts import Extract
from touchline.ingest.further_fields import field_report, with_further_fields
from touchline.ingest.intake import IngestBatch, count_extracted_rows
from touchline.ingest.unpack import explode_table_records, write_unpacked
from touchline.runtime import run_concurrently
from touchline.sources import documents
from touchline.sources.archive import write_archive
from touchline.sources.documents import DocumentKind
from touchline.sources.landing import read_landed_files
from touchline.sources.output import Output
from touchline.sources.schemas import MATCH_COLUMNS, PROVENANCE_COLUMNS

NESTED_BOOTSTRAP_KEYS = ("events", "fixtures", "settings")
# Multi-table jobs accept a single object where an array is expected, and vice versa, so the record is not dropped.
ANY_SHAPE_EXTRACTS = tuple(
    replace(extract, shape="either") for extract in extracts.ALL_EXTRACTS
)


def extract_all(
    files_df: DataFrame,
    writer: Output,
    wanted: Sequence[Extract] = extracts.ALL_EXTRACTS,
    kinds: Sequence[DocumentKind] | None = None,
    subject: str = "all",
    all_fields: bool = False,
) -> dict[Extract, DataFrame]:
    """Archive the valid documents of ``kinds`` (default: all) and write their tables listed in ``wanted``.

    With ``all_fields``, an initial pass discovers undeclared fields and adds a column for each.
    The archive is gzipped because, uncompressed, it would be several times the size of all the tables.
    """
    wanted, batch = [
        extract for extract in wanted if kinds is None or extract.kind in kinds
    ], IngestBatch(files_df, kinds)
    if all_fields:
        wanted = run_concurrently(
            writer.spark,
            [
                partial(with_further_fields, extract, batch.current)
                for extract in wanted
            ],
        )
    archive_task = partial(
        write_archive, batch.current, writer, f"raw/{subject}", compression="gzip"
    )
    return batch.write(writer, subject, wanted, archive_task)


def _extract_subject(
    source: str, writer: Output, kinds: Sequence[DocumentKind], subject: str
) -> DataFrame:
    return count_extracted_rows(
        extract_all(
            read_landed_files(writer.spark, source, kinds),
            writer,
            ANY_SHAPE_EXTRACTS,
            kinds,
            subject,
        )
    )


def extract_run(
    spark: SparkSession, source: str, target: str | None = None, export_csv: bool = True
) -> DataFrame:
    """Validate all thirteen document kinds and write the fifteen raw tables; return row counts per league."""
    return count_extracted_rows(
        extract_all(
            read_landed_files(spark, source),
            Output(spark, target, export_csv),
            ANY_SHAPE_EXTRACTS,
        )
    )


def extract_all_fields(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    export_csv: bool = False,
) -> DataFrame:
    """Write the fifteen raw tables, including undeclared fields; return a profile of each field."""
    writer = Output(spark, target, export_csv)
    return field_report(
        extract_all(
            read_landed_files(spark, source),
            writer,
            ANY_SHAPE_EXTRACTS,
            all_fields=True,
        )
    )


def ingest_league(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extract transactions, members, ownership and draft picks; trades are only validated and archived."""
    return _extract_subject(
        source, Output(spark, target), documents.LEAGUE_WIDE_KINDS, "leagues"
    )


def ingest_players(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extract every player's match history and upcoming fixtures; return row counts."""
    return _extract_subject(
        source, Output(spark, target), [documents.PLAYER], "players"
    )


def ingest_managers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extract every manager's scores and profile; return row counts per league."""
    return _extract_subject(
        source, Output(spark, target), [documents.MANAGER_HISTORY], "managers"
    )


def _ingest_table(
    source: str, writer: Output, extract: Extract, *related_extracts: Extract
) -> DataFrame:
    """Write the table for ``extract`` and any related tables from the same documents; return the first as written."""
    kinds = [extract.kind]
    batch = IngestBatch(read_landed_files(writer.spark, source, kinds), kinds)
    return batch.write(writer, extract.kind.name, [extract, *related_extracts])[extract]


def ingest_bootstrap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the four game-wide documents and write players, clubs and positions; return the players.

    The gameweek calendar, upcoming fixtures and settings are also written, as one nested row each.
    """
    kinds = documents.SUMMARY_KINDS
    writer = Output(spark, target)
    flat_extracts = [extracts.ELEMENTS, extracts.TEAMS, extracts.ELEMENT_TYPES]
    batch = IngestBatch(read_landed_files(spark, source, kinds), kinds)
    nested_df = explode_table_records(
        batch.current.where(documents.is_document_kind(documents.BOOTSTRAP)),
        NESTED_BOOTSTRAP_KEYS,
    )
    written_tables = batch.write(
        writer, "summary", flat_extracts, partial(write_unpacked, nested_df, writer)
    )
    return written_tables[extracts.ELEMENTS].drop(*PROVENANCE_COLUMNS)


def ingest_player_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every player's match history."""
    return _ingest_table(source, Output(spark, target), extracts.PLAYER_HISTORY).select(
        *MATCH_COLUMNS
    )


def ingest_player_fixtures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every player's upcoming fixtures; postponed fixtures have a null gameweek."""
    return _ingest_table(source, Output(spark, target), extracts.PLAYER_FIXTURES).drop(
        *PROVENANCE_COLUMNS
    )


def ingest_fixtures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the season's played and unplayed fixtures from all gameweek documents."""
    return _ingest_table(source, Output(spark, target), extracts.FIXTURES).drop(
        *PROVENANCE_COLUMNS
    )


def ingest_league_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the leagues and their members; return the members, including placeholders."""
    return _ingest_table(
        source, Output(spark, target), extracts.LEAGUE_ENTRIES, extracts.LEAGUES
    ).drop(*PROVENANCE_COLUMNS)


def ingest_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every league's waiver claims and free-agent transfers, regardless of result."""
    return _ingest_table(source, Output(spark, target), extracts.TRANSACTIONS).drop(
        *PROVENANCE_COLUMNS
    )


def ingest_ownership_status(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each player's owner per league; ``file_id`` distinguishes a league's divisions."""
    written_df = _ingest_table(source, Output(spark, target), extracts.OWNERSHIP_STATUS)
    return written_df.select("league_id", "file_id", *extracts.OWNERSHIP_STATUS.fields)


def ingest_draft_choices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every league's initial draft picks."""
    return _ingest_table(source, Output(spark, target), extracts.DRAFT_CHOICES).drop(
        *PROVENANCE_COLUMNS
    )


def ingest_manager_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every manager's gameweek scores as reported by the game."""
    written_df = _ingest_table(source, Output(spark, target), extracts.MANAGER_HISTORY)
    return written_df.drop("file_entry", "rank", "rank_sort", *PROVENANCE_COLUMNS)


def ingest_manager_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one profile per manager, without the nested list of their leagues."""
    written_df = _ingest_table(source, Output(spark, target), extracts.MANAGER_ENTRIES)
    return written_df.select("file_id", "league_id", *extracts.MANAGER_ENTRIES.fields)


def ingest_picks(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every squad pick with the derived ``played`` column, and a second table without it."""
    writer = Output(spark, target)
    written_df = _ingest_table(source, writer, extracts.MANAGER_PICKS)
    writer.table("manager_picks_as_sent.parquet", written_df.drop("played"))
    return written_df.drop(*PROVENANCE_COLUMNS)


def ingest_auto_subs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the automatic substitutions, with a sequence number per manager and gameweek."""
    written_df = _ingest_table(source, Output(spark, target), extracts.AUTO_SUBS)
    return written_df.select(
        "file_id",
        "seq_per_wk_per_manager",
        "league_id",
        "entry",
        "event",
        *extracts.AUTO_SUBS.fields,
    )
