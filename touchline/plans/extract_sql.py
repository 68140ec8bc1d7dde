"""DuckDB SQL for the raw tables and their row counts."""

from touchline.plans.common_sql import latest_valid_files, fields, items

# Maps each file name to (required key, keys to extract).
_EXTRACT_KEYS_BY_FILE = {
    "bootstrap.json": ("elements", ["elements", "teams", "element_types"]),
    "player_N.json": ("fixtures", ["history", "fixtures"]),
    "gw_N.json": ("elements", ["fixtures"]),
    "transactions.json": ("transactions", ["transactions"]),
    "league_manager_details.json": ("league", ["league", "league_entries"]),
    "player_ownership.json": ("element_status", ["element_status"]),
    "initial_draft_picks.json": ("choices", ["choices"]),
    "manager_N.json": ("history", ["history", "entry"]),
    "manager_N_N.json": ("picks", ["picks", "subs"]),
}


def latest_items(name: str, key: str, or_object: bool = False) -> str:
    return items(
        latest_valid_files(name, _EXTRACT_KEYS_BY_FILE[name][0]), key, or_object
    )


def _build_extract_counts_sql(*file_names: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS file_name, '{key}' AS json_key, league_id, count(*) AS row_count,
            count(DISTINCT file_id) AS file_count
        FROM {latest_items(name, key, or_object=True)} GROUP BY league_id"""
        for name in file_names
        for key in _EXTRACT_KEYS_BY_FILE[name][1]
    )


EXTRACT_COUNTS = _build_extract_counts_sql(*_EXTRACT_KEYS_BY_FILE)
LEAGUE_EXTRACT_COUNTS = _build_extract_counts_sql(
    "transactions.json",
    "league_manager_details.json",
    "player_ownership.json",
    "initial_draft_picks.json",
)
PLAYER_EXTRACT_COUNTS = _build_extract_counts_sql("player_N.json")
MANAGER_EXTRACT_COUNTS = _build_extract_counts_sql("manager_N.json")

_ALL_RECORDS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS file_name, '{key}' AS json_key, item FROM {latest_items(name, key, or_object=True)}"
    for name, (_, keys) in _EXTRACT_KEYS_BY_FILE.items()
    for key in keys
)
FIELD_REPORT = f"""
WITH cells AS (
    SELECT *, json_extract(item, '$."' || field || '"') AS value, json_type(value) AS kind
    FROM (SELECT *, unnest(json_keys(item)) AS field FROM ({_ALL_RECORDS}))
)
SELECT file_name, json_key, field, count(*) AS filled,
    count(*) FILTER (kind = 'BOOLEAN' AND value::TEXT = 'true') AS true_count,
    sum(TRY_CAST(value ->> '$' AS DOUBLE))
        FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR field = 'ict_index') AS number_sum
FROM cells
WHERE kind <> 'NULL' AND field <> 'league_id' AND (json_key, field) <> ('entry', 'league_set')
    AND (file_name, field) NOT IN
        (('player_N.json', 'element'), ('manager_N_N.json', 'entry'), ('manager_N_N.json', 'event'))
GROUP BY ALL
"""

TEAMS = f"""SELECT {fields("id, name TEXT, short_name TEXT")} FROM {latest_items("bootstrap.json", "teams")}"""

ELEMENT_TYPES = f"""
SELECT {fields("id, singular_name TEXT, singular_name_short TEXT")}
FROM {latest_items("bootstrap.json", "element_types")}
"""

ELEMENTS = f"""
SELECT {fields("id, web_name TEXT, first_name TEXT, team, element_type, draft_rank, total_points, minutes")},
    {fields("goals_scored, assists, bonus, ict_index DOUBLE, news TEXT")}
FROM {latest_items("bootstrap.json", "elements")}
"""

PLAYER_HISTORY = f"""
SELECT {fields("id")}, first_number AS element,
    {fields("event INT, fixture, opponent_team, detail TEXT, minutes, goals_scored, assists, clean_sheets")},
    {fields("goals_conceded, yellow_cards, saves, bonus, ict_index DOUBLE, total_points")}
FROM {latest_items("player_N.json", "history")}
"""

PLAYER_FIXTURES = f"""
SELECT first_number AS element, {fields("id, event INT, kickoff_time TEXT, is_home BOOLEAN, opponent")}
FROM {latest_items("player_N.json", "fixtures")}
"""

FIXTURES = f"""
SELECT first_number::INT AS file_event,
    {fields("id, event INT, kickoff_time TEXT, team_h, team_a, team_h_score, team_a_score, finished BOOLEAN")}
FROM {latest_items("gw_N.json", "fixtures")}
"""

LEAGUE_ENTRIES = f"""
SELECT league_id, league_name, {fields("id, entry_id, entry_name TEXT, player_first_name TEXT")},
    {fields("player_last_name TEXT, short_name TEXT, waiver_pick INT, joined_time TEXT")}
FROM {latest_items("league_manager_details.json", "league_entries")}
"""

TRANSACTION_FIELDS = fields(
    "entry, event INT, element_in, element_out, kind TEXT, result TEXT, priority INT, added TEXT"
)
LEAGUE_TRANSACTIONS = f"""
SELECT league_id, {fields("id")}, {TRANSACTION_FIELDS} FROM {latest_items("transactions.json", "transactions")}
"""

OWNERSHIP_STATUS = f"""
SELECT league_id, file_id, {fields("element, owner, status TEXT")}
FROM {latest_items("player_ownership.json", "element_status")}
"""

DRAFT_CHOICES = f"""
SELECT league_id, {fields("id, entry, element, round INT, pick INT, overall_pick INT, was_auto BOOLEAN")},
    {fields("choice_time TEXT, entry_name TEXT, player_first_name TEXT, player_last_name TEXT")}
FROM {latest_items("initial_draft_picks.json", "choices")}
"""

MANAGER_HISTORY = f"""
SELECT league_id, {fields("id, entry, event INT, points, total_points, event_transfers, points_on_bench")}
FROM {latest_items("manager_N.json", "history")}
"""

MANAGER_ENTRIES = f"""
SELECT file_id, league_id,
    {fields("id, name TEXT, player_first_name TEXT, player_last_name TEXT, started_event INT, favourite_team")}
FROM (SELECT *, doc -> 'entry' AS item FROM {latest_valid_files("manager_N.json", "history")})
WHERE json_type(item) = 'OBJECT'
"""

MANAGER_PICKS = f"""
SELECT league_id, first_number AS entry, second_number AS event, TRY_CAST(item ->> 'position' AS INT) AS slot,
    {fields("element, multiplier INT, is_captain BOOLEAN, is_vice_captain BOOLEAN")},
    coalesce(slot <= 11, false) AS played
FROM {latest_items("manager_N_N.json", "picks")}
"""

AUTO_SUBS = f"""
SELECT file_id, item_number AS seq_per_wk_per_manager, league_id, first_number AS entry, second_number AS event,
    {fields("element_in, element_out")}
FROM {latest_items("manager_N_N.json", "subs")}
"""
