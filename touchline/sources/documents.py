"""Definitions and validation for the JSON documents served by the game API.

A *files* table has one row per fetch: ``file_id``, ``league_id`` (null for game-wide documents),
``path``, ``fetched_at`` and ``body``. Each path is fetched many times, and any fetch can fail.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from touchline.functions.json_text import VALID, validate_json_shape
from touchline.functions.text import decode, file_name
from touchline.operators.dedupe import first_per_group
from touchline.operators.sizing import repartition_if_small

FILE_KEY = ["league_id", "path"]
FILE_COLUMNS = ["file_id", "league_id", "path", "fetched_at", "body"]
ID_TYPES = {"element": "bigint", "entry": "bigint", "event": "int"}

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder in ``template`` with the value of that column."""
    return format_string(
        _PLACEHOLDER.sub("%s", template), *_PLACEHOLDER.findall(template)
    )


@dataclass(frozen=True)
class DocumentKind:
    """A document kind, defined by its API endpoint, landing path and required top-level key."""

    name: str
    endpoint: str
    path: str
    required_key: str | None

    @property
    def file_name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def ids(self) -> list[str]:
        """Names of the ID placeholders in the file name, in order."""
        return _PLACEHOLDER.findall(self.file_name)

    def pattern(self, replacement: str = "N") -> str:
        """Return the file name with ``replacement`` substituted for each ID placeholder."""
        return _PLACEHOLDER.sub(replacement, self.file_name)


# API endpoints, each with its landing path and the top-level key required in a valid response.
GAME_STATUS = DocumentKind(
    "game_status", "game", "summary/overall_game_status.json", None
)
EVENT_STATUS = DocumentKind(
    "event_status", "pl/event-status", "summary/current_event_status.json", None
)
TOP_SCORERS = DocumentKind(
    "top_scorers", "top-elements", "summary/top_scorers.json", "1"
)
BOOTSTRAP = DocumentKind(
    "bootstrap", "bootstrap-static", "summary/bootstrap.json", "elements"
)
PLAYER = DocumentKind(
    "player", "element-summary/{element}", "player/player_{element}.json", "fixtures"
)
GAMEWEEK = DocumentKind(
    "gameweek", "event/{event}/live", "gw_info/gw_{event}.json", "elements"
)
TRANSACTIONS = DocumentKind(
    "transactions",
    "draft/league/{league_id}/transactions",
    "league/transactions/transactions.json",
    "transactions",
)
LEAGUE_DETAILS = DocumentKind(
    "league",
    "league/{league_id}/details",
    "league/manager_details/league_manager_details.json",
    "league",
)
OWNERSHIP = DocumentKind(
    "element_status",
    "league/{league_id}/element-status",
    "league/player_ownership/player_ownership.json",
    "element_status",
)
DRAFT = DocumentKind(
    "choices",
    "draft/{league_id}/choices",
    "league/draft_picks/initial_draft_picks.json",
    "choices",
)
TRADES = DocumentKind(
    "trades",
    "draft/league/{league_id}/trades",
    "league/trades/current_trades.json",
    "trades",
)
MANAGER_HISTORY = DocumentKind(
    "history",
    "entry/{entry}/history",
    "manager/overall_history/manager_{entry}.json",
    "history",
)
MANAGER_PICKS = DocumentKind(
    "picks",
    "entry/{entry}/event/{event}",
    "manager/event_history/manager_{entry}_{event}.json",
    "picks",
)

SUMMARY_KINDS = (GAME_STATUS, EVENT_STATUS, TOP_SCORERS, BOOTSTRAP)
GAME_KINDS = (*SUMMARY_KINDS, PLAYER, GAMEWEEK)
LEAGUE_WIDE_KINDS = (TRANSACTIONS, LEAGUE_DETAILS, OWNERSHIP, DRAFT, TRADES)
LEAGUE_KINDS = (*LEAGUE_WIDE_KINDS, MANAGER_HISTORY, MANAGER_PICKS)
ALL_KINDS = (*GAME_KINDS, *LEAGUE_KINDS)
KINDS_BY_NAME = {kind.name: kind for kind in ALL_KINDS}


def is_document_kind(*kinds: DocumentKind) -> Column:
    return col("document").isin([kind.name for kind in kinds])


def add_path_metadata(files: DataFrame) -> DataFrame:
    """Add the ``document`` kind and the ``element``, ``entry`` and ``event`` IDs parsed from the file name."""
    name = file_name()
    # A slash is a safe placeholder for numbers because it cannot appear in a file name.
    name_pattern = regexp_replace(name, "[0-9]+", "/")
    tagged = files.withColumn(
        "document",
        decode(name_pattern, {kind.pattern("/"): kind.name for kind in ALL_KINDS}),
    )
    id_values = regexp_extract_all(name, lit("[0-9]+"), 0)

    def extract_id(id_name: str) -> Column:
        index_by_kind = {
            kind.name: kind.ids.index(id_name)
            for kind in ALL_KINDS
            if id_name in kind.ids
        }
        return get(id_values, decode(col("document"), index_by_kind)).try_cast(
            ID_TYPES[id_name]
        )

    return tagged.withColumns({id_name: extract_id(id_name) for id_name in ID_TYPES})


def required_key() -> Column:
    """Return the top-level key required by the row's document kind, or null if any JSON object is valid."""
    return decode(col("document"), {kind.name: kind.required_key for kind in ALL_KINDS})


def validate_files(
    files: DataFrame, kinds: Sequence[DocumentKind] | None = None
) -> DataFrame:
    """Add path metadata and a validation ``verdict`` to each file, filtering to ``kinds`` if given.

    The verdict is ``valid`` or the first failed check: ``unknown_file``, ``empty``, ``malformed``,
    ``not_object`` or ``missing_key``.
    """
    # Duplicate keys are well-formed JSON and pass validation, so the variant parser must accept them too.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tagged = (
        add_path_metadata(files)
        if kinds is None
        else add_path_metadata(files).where(is_document_kind(*kinds))
    )
    if not files.isStreaming:
        tagged = repartition_if_small(tagged, FILE_KEY)
    verdict = when(col("document").isNull(), "unknown_file")
    return tagged.withColumn(
        "verdict", verdict.otherwise(validate_json_shape(col("body"), required_key()))
    )


def is_valid() -> Column:
    return col("verdict") == VALID


def accepted(validated_files: DataFrame) -> DataFrame:
    return validated_files.where(is_valid())


def rejected(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their original columns and verdict."""
    return validated_files.where(~is_valid()).select(*FILE_COLUMNS, "verdict")


def newest_first() -> list[Column]:
    return [desc("fetched_at"), desc("file_id")]


def drop_superseded(
    validated_files: DataFrame, key: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Keep the latest valid file per ``key``. Invalid files are all retained and never supersede another file."""
    invalid_file_id = when(~is_valid(), col("file_id"))
    return first_per_group(validated_files, [*key, invalid_file_id], newest_first())


def current_documents(files: DataFrame, *kinds: DocumentKind) -> DataFrame:
    """Return the latest valid file of the given kinds for each league and path."""
    return accepted(drop_superseded(validate_files(files, kinds)))
