"""Raw table definitions, each specifying the document kind and JSON key to extract records from."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    get_json_object,
    lit,
    posexplode,
)
from pyspark.sql.types import DataType, MapType

from touchline.functions.game import is_starter
from touchline.functions.json_text import json_items, json_object
from touchline.sources import documents, schemas
from touchline.sources.documents import DocumentKind
from touchline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    Columns,
    as_struct,
)

_ANY_RECORD = MapType(TEXT, schemas.JSON)


class DiscoveredField(NamedTuple):
    """A field discovered in the source documents, with its output column and data type."""

    field: str
    column: str
    data_type: DataType


@dataclass(frozen=True, eq=False)
class Extract:
    """Specification for extracting a table from documents of one kind.

    The value at ``key`` yields records only if it matches ``shape``: one per element for an array, or one
    for an object. ``fields`` are read from each record, and those in ``left_out`` are excluded. ``beside``
    maps extra columns to JSON paths elsewhere in the document, and ``derive`` adds derived columns.
    """

    name: str
    kind: DocumentKind
    key: str
    fields: Columns
    shape: Literal["array", "object", "either"] = "array"
    left_out: tuple[str, ...] = ()
    renamed: Mapping[str, str] = field(default_factory=dict)
    further: tuple[DiscoveredField, ...] = ()
    beside: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from source field names to output column names."""
        declared = {name: self.renamed.get(name, name) for name in self.fields}
        return declared | {extra.field: extra.column for extra in self.further}

    def where(self, condition: Column) -> Self:
        """Return a copy of this extract filtered by ``condition``."""
        return replace(
            self,
            derive=lambda df: (self.derive(df) if self.derive else df).where(condition),
        )

    def raw_records(self, validated_docs: DataFrame) -> DataFrame:
        """Return one row per record, with all its fields in a ``record`` map column."""
        matching_docs = validated_docs.where(documents.is_document_kind(self.kind))
        return matching_docs.select(explode(self._records(_ANY_RECORD)).alias("record"))

    def rows(self, validated_docs: DataFrame) -> DataFrame:
        """Extract one row per record from the given valid documents, without a shuffle.

        Each row includes its source file's league, the IDs from the file name, and the lineage columns
        ``file_id``, ``fetched_at`` and ``item_number``. An ID whose name collides with one of ``fields``
        is prefixed with ``file_``.
        """
        id_cols = {
            f"file_{id_name}" if id_name in self.fields else id_name: col(id_name)
            for id_name in self.kind.ids
        }
        league_cols = (
            {"league_id": col("league_id")}
            if self.kind in documents.LEAGUE_KINDS
            else {}
        )
        json_path_cols = {
            name: get_json_object("body", path) for name, path in self.beside.items()
        }
        metadata_cols = {**league_cols, **id_cols, **json_path_cols}
        # The game's API serializes decimals as strings.
        source_types = {
            name: TEXT if data_type == DOUBLE else data_type
            for name, data_type in self.fields.items()
        }
        records, record = self._records(as_struct(source_types)), col("record")
        extra_cols = [
            record["all"][extra.field].try_cast(extra.data_type).alias(extra.column)
            for extra in self.further
        ]
        if extra_cols:
            records = arrays_zip(
                records.alias("declared"), self._records(_ANY_RECORD).alias("all")
            )
            record = record["declared"]
        df = (
            validated_docs.where(documents.is_document_kind(self.kind))
            .withColumns(metadata_cols)
            .select(
                *metadata_cols,
                "file_id",
                "fetched_at",
                posexplode(records).alias("place", "record"),
            )
            .select(
                *metadata_cols,
                *[
                    record[name].try_cast(data_type).alias(name)
                    for name, data_type in self.fields.items()
                ],
                *extra_cols,
                "file_id",
                "fetched_at",
                (col("place") + 1).alias("item_number"),
            )
        )
        return self.finish(df)

    def finish(self, df: DataFrame) -> DataFrame:
        """Rename fields to their output column names and apply ``derive``, if set."""
        renamed_df = df.withColumnsRenamed(dict(self.renamed))
        return self.derive(renamed_df) if self.derive else renamed_df

    def _records(self, record_type: DataType) -> Column:
        single_record = json_object(col("body"), self.key, record_type)
        if self.shape == "object":
            return single_record
        return json_items(
            col("body"),
            self.key,
            record_type,
            otherwise=single_record if self.shape == "either" else None,
        )


def _with_played(picks: DataFrame) -> DataFrame:
    return picks.withColumn("played", coalesce(is_starter(), lit(False)))


def _with_sequence(subs: DataFrame) -> DataFrame:
    return subs.withColumn("seq_per_wk_per_manager", col("item_number"))


_FIXTURE_FIELDS = {"id": BIGINT, "event": INT, "kickoff_time": TEXT}
_SWAP_FIELDS = {"element_in": BIGINT, "element_out": BIGINT}

ELEMENTS = Extract("elements", documents.BOOTSTRAP, "elements", schemas.PLAYER_COLUMNS)
TEAMS = Extract("teams", documents.BOOTSTRAP, "teams", schemas.TEAM_COLUMNS)
ELEMENT_TYPES = Extract(
    "element_types", documents.BOOTSTRAP, "element_types", schemas.POSITION_COLUMNS
)
# Match records can contain the wrong player ID, so always take it from the file name.
PLAYER_HISTORY = Extract(
    "player_history",
    documents.PLAYER,
    "history",
    {
        name: data_type
        for name, data_type in schemas.MATCH_COLUMNS.items()
        if name != "element"
    },
    left_out=("element",),
)
PLAYER_FIXTURES = Extract(
    "player_fixtures",
    documents.PLAYER,
    "fixtures",
    {**_FIXTURE_FIELDS, "is_home": BOOLEAN, "opponent": BIGINT},
    left_out=("element",),
)
FIXTURES = Extract(
    "fixtures",
    documents.GAMEWEEK,
    "fixtures",
    {
        **_FIXTURE_FIELDS,
        "team_h": BIGINT,
        "team_a": BIGINT,
        "team_h_score": BIGINT,
        "team_a_score": BIGINT,
        "finished": BOOLEAN,
    },
)
TRANSACTIONS = Extract(
    "league_transactions",
    documents.TRANSACTIONS,
    "transactions",
    schemas.TRANSACTION_COLUMNS,
)
LEAGUES = Extract(
    "leagues",
    documents.LEAGUE_DETAILS,
    "league",
    {"id": BIGINT, "name": TEXT, "start_event": INT},
    shape="object",
)
LEAGUE_ENTRIES = Extract(
    "league_entries",
    documents.LEAGUE_DETAILS,
    "league_entries",
    {**schemas.MEMBER_COLUMNS, "joined_time": TEXT},
    beside={"league_name": "$.league.name"},
)
OWNERSHIP_STATUS = Extract(
    "ownership_status",
    documents.OWNERSHIP,
    "element_status",
    {"element": BIGINT, "owner": BIGINT, "status": TEXT},
)
DRAFT_CHOICES = Extract(
    "draft_choices",
    documents.DRAFT,
    "choices",
    {
        **schemas.DRAFT_CHOICE_COLUMNS,
        "choice_time": TEXT,
        **schemas.MANAGER_NAME_COLUMNS,
    },
)
MANAGER_HISTORY = Extract(
    "manager_history", documents.MANAGER_HISTORY, "history", schemas.SCORE_COLUMNS
)
# Exclude the profile's nested league list, since ``league_entries`` already covers membership.
MANAGER_ENTRIES = Extract(
    "manager_entries",
    documents.MANAGER_HISTORY,
    "entry",
    {
        "id": BIGINT,
        "name": TEXT,
        "player_first_name": TEXT,
        "player_last_name": TEXT,
        "started_event": INT,
        "favourite_team": BIGINT,
    },
    shape="object",
    left_out=("league_set",),
)
MANAGER_PICKS = Extract(
    "manager_picks",
    documents.MANAGER_PICKS,
    "picks",
    {"position": INT, "element": BIGINT, **schemas.CAPTAINCY_COLUMNS},
    left_out=("entry", "event"),
    renamed={"position": "slot"},
    derive=_with_played,
)
AUTO_SUBS = Extract(
    "auto_subs",
    documents.MANAGER_PICKS,
    "subs",
    _SWAP_FIELDS,
    left_out=("entry", "event"),
    derive=_with_sequence,
)

ALL_EXTRACTS = (
    ELEMENTS,
    TEAMS,
    ELEMENT_TYPES,
    PLAYER_HISTORY,
    PLAYER_FIXTURES,
    FIXTURES,
    TRANSACTIONS,
    LEAGUES,
    LEAGUE_ENTRIES,
    OWNERSHIP_STATUS,
    DRAFT_CHOICES,
    MANAGER_HISTORY,
    MANAGER_ENTRIES,
    MANAGER_PICKS,
    AUTO_SUBS,
)

# Trades are not used in any analysis and are exported only on request. ``items`` is kept as schemaless JSON.
TRADES = Extract(
    "trades",
    documents.TRADES,
    "trades",
    {
        "id": BIGINT,
        "event": INT,
        "offered_entry": BIGINT,
        "received_entry": BIGINT,
        "state": TEXT,
        "items": schemas.JSON,
    },
)
