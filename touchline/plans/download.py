"""The download job: build a manifest of required documents, then fetch, validate and land them.

Every response is appended to the target's ``game_files`` and ``league_files``, which the extract job
reads. With ``as_files``, valid responses are also exported as JSON files under ``landed/``; disable it
for large downloads to avoid creating too many small files. With ``resume``, documents that already
have a valid copy in the target are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from touchline.functions.json_text import json_item_count
from touchline.functions.text import file_name
from touchline.ingest import extracts, manifest
from touchline.operators.dedupe import first_per_group
from touchline.operators.joins import join_null_safe
from touchline.operators.reshape import union_by_name
from touchline.runtime import materialize
from touchline.sources import documents
from touchline.sources.documents import current_documents
from touchline.sources.filesystem import StoragePath
from touchline.sources.landing import (
    append_fetches,
    has_file_tables,
    read_landed_files,
    export_file_tree,
)
from touchline.sources.output import Output
from touchline.sources.tables import Tables
from touchline.sources.web import WebService, fetch, split_manifest, replay

_DOCUMENT_KEY = ["league_id", "file_name"]
_REPORT_COLUMNS = ["league_id", "path", "status", "attempts", "verdict"]


def _build_manager_manifest(
    entries_df: DataFrame,
    game_files_df: DataFrame,
    managers: Sequence[int] | None,
    first_gameweek: int,
    last_gameweek: int | None,
) -> DataFrame:
    managers_df = manifest.get_listed_managers(entries_df)
    if managers is not None:
        managers_df = managers_df.where(col("entry").isin(list(managers)))
    if last_gameweek is None:
        last_gameweek = manifest.get_current_gameweek(game_files_df)
    return manifest.build_manager_manifest(managers_df, first_gameweek, last_gameweek)


def _build_manifest_from_tables(
    spark: SparkSession,
    source: str,
    leagues: Sequence[int] | None,
    managers: Sequence[int] | None,
    first_gameweek: int,
    last_gameweek: int | None,
) -> DataFrame:
    tables = Tables(spark, source)
    game_files_df = read_landed_files(spark, source, [documents.GAME_STATUS])
    entries_df = tables.league_entries.where(
        lit(True) if leagues is None else col("league_id").isin(list(leagues))
    )
    return union_by_name(
        [
            manifest.build_game_manifest(spark, first_gameweek),
            manifest.build_player_manifest(tables.elements),
            manifest.build_league_manifest(entries_df),
            _build_manager_manifest(
                entries_df, game_files_df, managers, first_gameweek, last_gameweek
            ),
        ]
    )


def _build_backlog(spark: SparkSession, source: str) -> DataFrame:
    league_files_df = read_landed_files(spark, source, documents.LEAGUE_KINDS)
    entries_df = extracts.LEAGUE_ENTRIES.rows(
        current_documents(league_files_df, documents.LEAGUE_DETAILS)
    )
    gameweek = manifest.get_current_gameweek(
        read_landed_files(spark, source, [documents.GAME_STATUS])
    )
    return manifest.backlog(
        league_files_df, manifest.get_listed_managers(entries_df), gameweek
    )


def _filter_pending_requests(
    wanted: DataFrame, folder: StoragePath, resume: bool
) -> DataFrame:
    if resume and has_file_tables(folder):
        return manifest.find_missing_documents(
            wanted, read_landed_files(folder.spark, str(folder))
        )
    return wanted


def _land_responses(
    responses_df: DataFrame, folder: StoragePath, as_files: bool
) -> DataFrame:
    validated_df = materialize(documents.validate_files(responses_df))
    # Append to the tables last: a resumed run skips any document that already has a valid copy there.
    if as_files:
        export_file_tree(documents.accepted(validated_df), folder / "landed")
    append_fetches(validated_df, folder)
    return validated_df


def _fetch_and_land(
    wanted: DataFrame, service: WebService, folder: StoragePath, as_files: bool
) -> DataFrame:
    return union_by_name(
        _land_responses(fetch(batch_df, service), folder, as_files)
        for batch_df in split_manifest(wanted, service)
    )


def document_manifest(
    spark: SparkSession,
    source: str,
    managers: Sequence[int] | None = None,
    first_gameweek: int = 1,
    last_gameweek: int | None = None,
) -> DataFrame:
    """List every document required for a full download of the stored leagues.

    Defaults to all managers in those leagues, up to the current gameweek.
    """
    return _build_manifest_from_tables(
        spark, source, None, managers, first_gameweek, last_gameweek
    ).select(*_DOCUMENT_KEY)


def refetch_backlog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the manifest of manager documents that still have no valid copy."""
    return (
        Output(spark, target)
        .table("backlog", _build_backlog(spark, source))
        .drop("file_name", "path", "endpoint")
    )


def fetch_api_documents(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    service: WebService | None = None,
    leagues: Sequence[int] | None = None,
    managers: Sequence[int] | None = None,
    first_gameweek: int = 1,
    last_gameweek: int | None = None,
    as_files: bool = True,
    resume: bool = False,
) -> DataFrame:
    """Fetch all documents for the stored leagues and return each one's validation status and item count.

    If no ``service`` is given, the responses recorded in ``source`` are replayed. Documents with no
    response body are reported as ``missing``.
    """
    folder = Output(spark, target).folder
    manifest_df = materialize(
        _build_manifest_from_tables(
            spark, source, leagues, managers, first_gameweek, last_gameweek
        )
    )
    pending_df = _filter_pending_requests(manifest_df, folder, resume)
    if service is None:
        responses_df = _land_responses(
            replay(pending_df, read_landed_files(spark, source)), folder, as_files
        )
    else:
        responses_df = _fetch_and_land(pending_df, service, folder, as_files)
    if resume:
        fetches_df = documents.validate_files(
            read_landed_files(spark, str(folder))
        ).withColumn("file_name", file_name())
        deduplicated_df = first_per_group(
            fetches_df,
            _DOCUMENT_KEY,
            [documents.is_valid().desc(), *documents.newest_first()],
        )
        responses_df = join_null_safe(
            deduplicated_df,
            manifest_df.select(*_DOCUMENT_KEY),
            _DOCUMENT_KEY,
            "left_semi",
        )
    return responses_df.select(
        "league_id",
        file_name().alias("file_name"),
        when(col("body").isNull(), "missing").otherwise(col("verdict")).alias("status"),
        when(
            documents.is_valid(), json_item_count(col("body"), documents.required_key())
        ).alias("item_count"),
    )


def _download_documents(
    leagues: DataFrame,
    service: WebService,
    folder: StoragePath,
    as_files: bool,
    resume: bool,
    managers: Sequence[int] | None = None,
    first_gameweek: int = 1,
    last_gameweek: int | None = None,
) -> DataFrame:
    """Download the game and league documents, then the player and manager documents.

    The first stage determines which players, managers and gameweeks exist.
    """

    def fetch_pending(*manifest_dfs: DataFrame) -> DataFrame:
        return _fetch_and_land(
            _filter_pending_requests(union_by_name(manifest_dfs), folder, resume),
            service,
            folder,
            as_files,
        )

    overviews_df = fetch_pending(
        manifest.build_game_manifest(folder.spark, first_gameweek),
        manifest.build_league_manifest(leagues),
    )
    files_df = read_landed_files(folder.spark, str(folder))
    valid_df = current_documents(
        files_df, documents.BOOTSTRAP, documents.LEAGUE_DETAILS
    )
    entries_df = extracts.LEAGUE_ENTRIES.rows(valid_df).join(
        leagues, "league_id", "left_semi"
    )
    details_df = fetch_pending(
        manifest.build_player_manifest(extracts.ELEMENTS.rows(valid_df)),
        _build_manager_manifest(
            entries_df, files_df, managers, first_gameweek, last_gameweek
        ),
    )
    return union_by_name([overviews_df, details_df]).select(*_REPORT_COLUMNS)


def download_leagues(
    spark: SparkSession,
    leagues: Sequence[int],
    service: WebService,
    target: str | None = None,
    managers: Sequence[int] | None = None,
    first_gameweek: int = 1,
    last_gameweek: int | None = None,
    as_files: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Download leagues given only their IDs and return each request's status and validation result."""
    league_ids_df = spark.createDataFrame(
        [(league_id,) for league_id in leagues], "league_id bigint"
    )
    folder = Output(spark, target).folder
    return _download_documents(
        league_ids_df,
        service,
        folder,
        as_files,
        resume,
        managers,
        first_gameweek,
        last_gameweek,
    )


def fetch_backlog(
    spark: SparkSession, source: str, service: WebService, as_files: bool = False
) -> DataFrame:
    """Resume the download for leagues already in ``source``, fetching the documents that have no valid copy."""
    league_ids_df = materialize(
        read_landed_files(spark, source, documents.LEAGUE_KINDS)
        .select("league_id")
        .dropna()
        .distinct()
    )
    return _download_documents(
        league_ids_df, service, StoragePath(spark, str(source)), as_files, resume=True
    )
