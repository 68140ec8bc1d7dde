"""Build download manifests and find the documents that are still missing.

A *manifest* has one row per document: ``league_id``, ``file_name``, its landing ``path``
and the ``endpoint`` that serves it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    get_json_object,
    inline,
    lit,
    nullifzero,
    sequence,
    struct,
    when,
)

from touchline.functions.numbers import or_zero
from touchline.functions.text import file_name
from touchline.operators.joins import join_null_safe
from touchline.operators.reshape import union_by_name
from touchline.rules import GAMEWEEKS, MANAGER_KEY, SQUAD_KEY
from touchline.sources import documents
from touchline.sources.documents import DocumentKind, fill_template


def get_current_gameweek(game_files: DataFrame) -> int:
    """Return the current gameweek from the latest valid status document, or 0 before the season starts."""
    statuses = documents.accepted(
        documents.validate_files(game_files, [documents.GAME_STATUS])
    )
    current_event = get_json_object("body", "$.current_event").try_cast("int")
    latest_row = (
        statuses.orderBy(*documents.newest_first()).select(current_event).first()
    )
    return (latest_row and latest_row[0]) or 0


def get_listed_managers(entries: DataFrame) -> DataFrame:
    """Return the distinct managers in the league entries, excluding placeholders with null ids."""
    return (
        entries.select("league_id", col("entry_id").alias("entry")).dropna().distinct()
    )


def _explode_gameweeks(first: int, last: int) -> Column:
    return explode(when(lit(first <= last), sequence(lit(first), lit(last))))


def _build_manifest_rows(entities: DataFrame, *kinds: DocumentKind) -> DataFrame:
    """Build one manifest row per entity and document kind, filling in ids from the columns of ``entities``."""
    locations = [
        struct(
            fill_template(kind.file_name).alias("file_name"),
            fill_template(kind.path).alias("path"),
            fill_template(kind.endpoint).alias("endpoint"),
        )
        for kind in kinds
    ]
    league_id = (
        col("league_id")
        if "league_id" in entities.columns
        else lit(None).cast("bigint")
    )
    return entities.select(league_id.alias("league_id"), inline(array(*locations)))


def build_game_manifest(spark: SparkSession, first_gameweek: int = 1) -> DataFrame:
    """Build a manifest of the summary documents and each gameweek to the season's end, to cover upcoming fixtures."""
    game = spark.range(1, numPartitions=1)
    gameweeks = game.select(
        _explode_gameweeks(first_gameweek, GAMEWEEKS).alias("event")
    )
    return union_by_name(
        [
            _build_manifest_rows(game, *documents.SUMMARY_KINDS),
            _build_manifest_rows(gameweeks, documents.GAMEWEEK),
        ]
    )


def build_player_manifest(elements: DataFrame) -> DataFrame:
    return _build_manifest_rows(
        elements.select(col("id").alias("element")).dropna().distinct(),
        documents.PLAYER,
    )


def build_league_manifest(leagues: DataFrame) -> DataFrame:
    return _build_manifest_rows(
        leagues.select("league_id").distinct(), *documents.LEAGUE_WIDE_KINDS
    )


def build_manager_manifest(
    managers: DataFrame, first_gameweek: int, last_gameweek: int
) -> DataFrame:
    """Build a manifest of each manager's history and their picks for each gameweek in the range."""
    squads = managers.withColumn(
        "event", _explode_gameweeks(first_gameweek, last_gameweek)
    )
    return union_by_name(
        [
            _build_manifest_rows(managers, documents.MANAGER_HISTORY),
            _build_manifest_rows(squads, documents.MANAGER_PICKS),
        ]
    )


def find_missing_documents(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Return the manifest rows, of any document kind, that have no valid copy in the fetched ``files``."""
    valid_files = documents.accepted(documents.validate_files(files)).select(
        "league_id", file_name().alias("file_name")
    )
    return join_null_safe(
        manifest, valid_files.distinct(), valid_files.columns, "left_anti"
    )


def backlog(
    league_files: DataFrame, managers: DataFrame, last_gameweek: int
) -> DataFrame:
    """Return a manifest of the manager documents that have no valid copy, regardless of age.

    ``event`` is null for the history document. ``attempts`` counts the failed fetches, and
    ``status`` is ``missing`` if there were none and ``invalid`` otherwise.
    """
    history = documents.MANAGER_HISTORY
    picks = documents.MANAGER_PICKS
    location_cols = {
        field: when(
            col("event").isNull(), fill_template(getattr(history, field))
        ).otherwise(fill_template(getattr(picks, field)))
        for field in ("file_name", "path", "endpoint")
    }
    expected = (
        managers.select(
            *MANAGER_KEY, _explode_gameweeks(0, max(last_gameweek, 0)).alias("event")
        )
        .withColumn("event", nullifzero("event"))
        .withColumns(location_cols)
    )
    fetch_stats = (
        documents.validate_files(league_files, [history, picks])
        .groupBy("league_id", file_name().alias("file_name"))
        .agg(
            count("*").alias("attempts"), bool_or(documents.is_valid()).alias("landed")
        )
    )
    pending = expected.join(fetch_stats, ["league_id", "file_name"], "left").where(
        ~col("landed").eqNullSafe(True)
    )
    status = when(col("attempts").isNull(), "missing").otherwise("invalid")
    return pending.select(
        *SQUAD_KEY,
        or_zero("attempts").alias("attempts"),
        status.alias("status"),
        *location_cols
    )
