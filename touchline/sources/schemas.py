"""Schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()
JSON = VariantType()

Columns = dict[str, DataType]


def as_struct(columns: Columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SEASON_STAT_COLUMNS: Columns = {
    "total_points": BIGINT,
    "minutes": BIGINT,
    "goals_scored": BIGINT,
    "assists": BIGINT,
    "bonus": BIGINT,
    "ict_index": DOUBLE,
}
MATCH_STAT_COLUMNS: Columns = {
    "total_points": BIGINT,
    "minutes": BIGINT,
    "goals_scored": BIGINT,
    "assists": BIGINT,
    "clean_sheets": BIGINT,
    "goals_conceded": BIGINT,
    "yellow_cards": BIGINT,
    "saves": BIGINT,
    "bonus": BIGINT,
    "ict_index": DOUBLE,
}

# Record schemas as returned by the game API.
TEAM_COLUMNS: Columns = {"id": BIGINT, "name": TEXT, "short_name": TEXT}
POSITION_COLUMNS: Columns = {
    "id": BIGINT,
    "singular_name": TEXT,
    "singular_name_short": TEXT,
}
PLAYER_COLUMNS: Columns = {
    "id": BIGINT,
    "web_name": TEXT,
    "first_name": TEXT,
    "team": BIGINT,
    "element_type": BIGINT,
    "draft_rank": BIGINT,
    **SEASON_STAT_COLUMNS,
    "news": TEXT,
}
MATCH_COLUMNS: Columns = {
    "id": BIGINT,
    "element": BIGINT,
    "event": INT,
    "fixture": BIGINT,
    "opponent_team": BIGINT,
    "detail": TEXT,
    **{
        name: data_type
        for name, data_type in MATCH_STAT_COLUMNS.items()
        if name != "total_points"
    },
    "total_points": BIGINT,
}
MEMBER_COLUMNS: Columns = {
    "id": BIGINT,
    "entry_id": BIGINT,
    "entry_name": TEXT,
    "player_first_name": TEXT,
    "player_last_name": TEXT,
    "short_name": TEXT,
    "waiver_pick": INT,
}
CAPTAINCY_COLUMNS: Columns = {
    "multiplier": INT,
    "is_captain": BOOLEAN,
    "is_vice_captain": BOOLEAN,
}
SCORE_COLUMNS: Columns = {
    "id": BIGINT,
    "entry": BIGINT,
    "event": INT,
    "points": BIGINT,
    "total_points": BIGINT,
    "rank": BIGINT,
    "rank_sort": BIGINT,
    "event_transfers": BIGINT,
    "points_on_bench": BIGINT,
}
TRANSACTION_COLUMNS: Columns = {
    "id": BIGINT,
    "entry": BIGINT,
    "event": INT,
    "element_in": BIGINT,
    "element_out": BIGINT,
    "kind": TEXT,
    "result": TEXT,
    "priority": INT,
    "added": TEXT,
}
DRAFT_CHOICE_COLUMNS: Columns = {
    "id": BIGINT,
    "entry": BIGINT,
    "element": BIGINT,
    "round": INT,
    "pick": INT,
    "overall_pick": INT,
    "was_auto": BOOLEAN,
}
MANAGER_NAME_COLUMNS: Columns = {
    "entry_name": TEXT,
    "player_first_name": TEXT,
    "player_last_name": TEXT,
}

# Lineage columns added during extraction to trace each row to its source document.
PROVENANCE_COLUMNS = ("file_id", "fetched_at", "item_number")
# Tables that the analysis expects to be deduplicated already. It deduplicates the others itself.
DEDUPLICATED_TABLES = (
    "teams",
    "element_types",
    "elements",
    "player_history",
    "draft_choices",
)
# Columns added by the analysis. An extra input column with a colliding name is renamed with an underscore.
ANNOTATION_COLUMNS = (
    "league_id",
    "entry",
    "slot",
    "manager",
    "started",
    "ideal",
    "history_id",
    "web_name",
    "team_name",
    "team_short_name",
    "position",
    "level",
    "player",
    "player_in",
    "player_out",
    "current_points",
    "current_points_rank",
    "original_owner",
    "current_owner",
)

_LEAGUE_ROW_COLUMNS: Columns = {"id": BIGINT, "league_id": BIGINT}
_FETCH_COLUMNS: Columns = {"path": TEXT, "fetched_at": TIME, "body": TEXT}

TABLE_SCHEMAS: dict[str, Columns] = {
    "teams": TEAM_COLUMNS,
    "element_types": POSITION_COLUMNS,
    "elements": PLAYER_COLUMNS,
    "player_history": MATCH_COLUMNS,
    "league_entries": {**_LEAGUE_ROW_COLUMNS, **MEMBER_COLUMNS},
    "manager_picks": {
        "league_id": BIGINT,
        "entry": BIGINT,
        "event": INT,
        "slot": INT,
        "element": BIGINT,
        **CAPTAINCY_COLUMNS,
        "fetched_at": TIME,
    },
    "manager_history": {**_LEAGUE_ROW_COLUMNS, **SCORE_COLUMNS, "fetched_at": TIME},
    "league_transactions": {
        **_LEAGUE_ROW_COLUMNS,
        **TRANSACTION_COLUMNS,
        "fetched_at": TIME,
    },
    "draft_choices": {
        **_LEAGUE_ROW_COLUMNS,
        **DRAFT_CHOICE_COLUMNS,
        **MANAGER_NAME_COLUMNS,
    },
    "fixture_list": {
        "id": BIGINT,
        "event": INT,
        "kickoff_time": TIME,
        "team_h": BIGINT,
        "team_a": BIGINT,
    },
    "game_files": {"file_id": BIGINT, **_FETCH_COLUMNS},
    "league_files": {"file_id": BIGINT, "league_id": BIGINT, **_FETCH_COLUMNS},
    "csv_extracts": {
        "file_id": BIGINT,
        "league_id": BIGINT,
        "path": TEXT,
        "body": TEXT,
    },
}
