"""DuckDB SQL for the document manifest, the refetch backlog and the download replay."""

from touchline.plans.common_sql import FILES, MEMBERS, valid_files
from touchline.plans.extract_sql import LEAGUE_ENTRIES
from touchline.plans.files_sql import REQUIRED_KEY, SHAPE_VERDICTS

_GAMEWEEKS_SO_FAR = f"""range(1, 1 + coalesce((
    SELECT TRY_CAST(doc ->> 'current_event' AS INT) FROM {valid_files("overall_game_status.json", None)}
    ORDER BY fetched_at DESC, file_id DESC LIMIT 1
), 0))"""

DOCUMENT_MANIFEST = f"""
SELECT NULL::BIGINT AS league_id,
    unnest(['overall_game_status', 'current_event_status', 'top_scorers', 'bootstrap']) || '.json' AS file_name
UNION SELECT NULL, 'player_' || id || '.json' FROM elements
UNION SELECT NULL, 'gw_' || unnest(range(1, 39)) || '.json'
UNION SELECT league_id,
    unnest(['transactions', 'league_manager_details', 'player_ownership', 'initial_draft_picks', 'current_trades'])
    || '.json' FROM league_entries
UNION SELECT league_id, 'manager_' || entry || '.json' FROM {MEMBERS}
UNION SELECT league_id, 'manager_' || entry || '_' || unnest({_GAMEWEEKS_SO_FAR}) || '.json' FROM {MEMBERS}
"""

REFETCH_BACKLOG = f"""
WITH managers AS (SELECT DISTINCT league_id, entry_id AS entry FROM ({LEAGUE_ENTRIES}) WHERE entry_id IS NOT NULL),
needed AS (
    SELECT *, concat_ws('_', 'manager', entry, event) || '.json' AS file_name
    FROM (SELECT *, unnest(list_append({_GAMEWEEKS_SO_FAR}, NULL))::INT AS event FROM managers)
),
landed AS (
    FROM {valid_files("manager_N.json", "history")} UNION ALL FROM {valid_files("manager_N_N.json", "picks")}
)
SELECT league_id, entry, event, count(file_id) AS attempts, if(attempts = 0, 'missing', 'invalid') AS status
FROM needed ANTI JOIN landed USING (league_id, file_name) LEFT JOIN {FILES} USING (league_id, file_name)
GROUP BY league_id, entry, event
"""

REPLAYED_DOCUMENTS = f"""
WITH answers AS (
    SELECT league_id, file_name, verdict,
        CASE WHEN verdict = 'valid' THEN json_extract(doc, '$."' || nullif({REQUIRED_KEY}, '') || '"') END AS value
    FROM {FILES} f JOIN ({SHAPE_VERDICTS}) v
        ON v.file_id = f.file_id AND (source_table = 'game_files') = (league_id IS NULL)
    QUALIFY row_number() OVER (PARTITION BY league_id, file_name ORDER BY fetched_at DESC, f.file_id DESC) = 1
)
SELECT m.league_id, m.file_name, coalesce(verdict, 'missing') AS status,
    CASE WHEN json_type(value) = 'ARRAY' THEN json_array_length(value)::BIGINT END AS item_count
FROM ({DOCUMENT_MANIFEST}) m
LEFT JOIN answers a ON a.file_name = m.file_name AND a.league_id IS NOT DISTINCT FROM m.league_id
"""
