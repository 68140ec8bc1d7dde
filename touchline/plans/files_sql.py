"""DuckDB SQL for the parts of the file-level jobs that can be expressed in SQL."""

from touchline.plans.common_sql import (
    FILES,
    latest_valid_files,
    fields,
    matches_file_name,
    items,
    json_array_items,
)

# Maps each file name to (document kind, required key).
_DOCUMENT_KINDS = {
    "overall_game_status.json": ("game_status", ""),
    "current_event_status.json": ("event_status", ""),
    "top_scorers.json": ("top_scorers", "1"),
    "bootstrap.json": ("bootstrap", "elements"),
    "player_N.json": ("player", "fixtures"),
    "gw_N.json": ("gameweek", "elements"),
    "transactions.json": ("transactions", "transactions"),
    "league_manager_details.json": ("league", "league"),
    "player_ownership.json": ("element_status", "element_status"),
    "initial_draft_picks.json": ("choices", "choices"),
    "current_trades.json": ("trades", "trades"),
    "manager_N.json": ("history", "history"),
    "manager_N_N.json": ("picks", "picks"),
}
_KIND, REQUIRED_KEY = (
    "CASE "
    + " ".join(
        f"WHEN {matches_file_name(name)} THEN '{spec[index]}'"
        for name, spec in _DOCUMENT_KINDS.items()
    )
    + " END"
    for index in (0, 1)
)

TAGGED_FETCHES = f"""
SELECT file_id, league_id, path, {_KIND} AS document,
    CASE WHEN document = 'player' THEN first_number END AS element,
    CASE WHEN document IN ('history', 'picks') THEN first_number END AS entry,
    CASE document WHEN 'gameweek' THEN TRY_CAST(first_number AS INT) WHEN 'picks' THEN second_number END AS event
FROM {FILES}
"""

SHAPE_VERDICTS = f"""
SELECT if(league_id IS NULL, 'game_files', 'league_files') AS source_table, file_id,
    CASE WHEN required IS NULL THEN 'unknown_file'
        WHEN regexp_full_match(coalesce(body, ''), '[ \\t\\r\\n]*') THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN required <> '' AND NOT list_contains(json_keys(doc), required) THEN 'missing_key'
        ELSE 'valid' END AS verdict
FROM (SELECT *, {REQUIRED_KEY} AS required FROM {FILES})
"""

_UNPACKED_FILE_STEMS = (
    "bootstrap transactions league_manager_details player_ownership initial_draft_picks"
)
_UNPACKED_FILES = " UNION ALL ".join(
    f"SELECT '{stem}' AS stem, doc FROM {latest_valid_files(stem + '.json', _DOCUMENT_KINDS[stem + '.json'][1])}"
    for stem in _UNPACKED_FILE_STEMS.split()
)
UNPACKED_TABLES = f"""
WITH members AS (SELECT *, unnest(json_keys(doc)) AS key FROM ({_UNPACKED_FILES})),
records AS (SELECT stem || '_' || key AS table_name, unnest({json_array_items("(doc -> key)", True)}) AS item FROM members)
SELECT table_name, count(*) AS row_count,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(json_keys(item))))), ','), '') AS column_names
FROM records GROUP BY table_name
"""

_NAME_COLUMNS = ("entry_name", "player_first_name", "player_last_name", "short_name")
_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _NAME_COLUMNS)
EXPORTED_MEMBERS = (
    f"SELECT id, league_id, entry_id, {_EMPTY_AS_NULL}, waiver_pick FROM league_entries"
)

EXPORTED_TRADES = f"""
SELECT {fields("offered_entry")}, league_id, {fields("id, event INT, received_entry")},
    nullif(item ->> 'state', '') AS state,
    CASE WHEN json_type(item, '$.items') = 'ARRAY' THEN json_array_length(item, '$.items')::BIGINT END
        AS item_count
FROM {items(latest_valid_files("current_trades.json", "trades"), "trades")}
"""
