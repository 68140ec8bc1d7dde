"""DuckDB reference queries for the incremental merge jobs."""

from touchline.plans.common_sql import (
    PICKS,
    SCORES,
    TRANSACTIONS,
    latest_valid_files,
    fields,
    items,
)
from touchline.plans.extract_sql import TRANSACTION_FIELDS, latest_items
from touchline.plans.managers_sql import MANAGER_SUMMARY


def _build_upsert_sql(stored_sql: str, updates_sql: str, key_columns: str) -> str:
    """Build an upsert query that labels each row with its change type.

    ``updates_sql`` must select the stored columns, followed by ``fetched_at``, ``file_id`` and ``item_number``.
    """
    return f"""
WITH stored AS {stored_sql},
updates AS (
    SELECT * EXCLUDE (fetched_at, file_id, item_number) FROM ({updates_sql})
    QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY fetched_at DESC, file_id DESC, item_number DESC) = 1
)
SELECT *, 'inserted' AS change FROM updates ANTI JOIN stored USING ({key_columns})
UNION ALL SELECT *, 'updated' FROM (FROM updates EXCEPT FROM stored) SEMI JOIN stored USING ({key_columns})
UNION ALL SELECT *, 'unchanged' FROM (FROM updates INTERSECT FROM stored)
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN updates USING ({key_columns})
"""


MERGED_SCORES = _build_upsert_sql(
    SCORES,
    f"""SELECT league_id, {fields("entry, event INT, points, total_points")}, fetched_at, file_id, item_number
    FROM {latest_items("manager_N.json", "history")}
    WHERE entry IS NOT NULL AND event IS NOT NULL AND points IS NOT NULL AND total_points IS NOT NULL""",
    "league_id, entry, event",
)

MERGED_TRANSACTIONS = _build_upsert_sql(
    TRANSACTIONS,
    f"""SELECT {fields("id")}, league_id, {TRANSACTION_FIELDS}, fetched_at, file_id, item_number
    FROM {latest_items("transactions.json", "transactions")} WHERE id IS NOT NULL""",
    "id",
)

LATEST_SQUAD_FILES = latest_valid_files(
    "manager_N_N.json", "picks", per="league_id, first_number, second_number"
)
LATEST_PICKS = f"""(
    SELECT league_id, first_number AS entry, second_number AS event,
        TRY_CAST(item ->> 'position' AS INT) AS slot, {fields("element")}
    FROM {items(LATEST_SQUAD_FILES, "picks")}
)"""

MERGED_SQUADS = f"""
WITH landed AS (FROM {LATEST_PICKS} WHERE slot IS NOT NULL AND element IS NOT NULL)
SELECT league_id, entry, event, count(*) AS pick_count,
    string_agg(element, ',' ORDER BY slot, element) AS squad, change
FROM (
    SELECT *, 'kept' AS change FROM {PICKS} ANTI JOIN landed USING (league_id, entry, event)
    UNION ALL SELECT *, 'replaced' FROM landed SEMI JOIN manager_picks USING (league_id, entry, event)
    UNION ALL SELECT *, 'added' FROM landed ANTI JOIN manager_picks USING (league_id, entry, event)
)
GROUP BY ALL
"""

_METRIC_COLUMNS = """league_id, entry, event, gw_points, total_points, points_on_bench, points_inc_bench,
    bench_points_div_total_points, attempted_transfers, successful_transfers"""
_IS_OLD = "fetched_at <= (SELECT max(fetched_at) - INTERVAL 168 HOURS FROM main.manager_history)"

REFRESHED_SUMMARY = f"""
WITH stored AS (
    WITH manager_history AS (FROM main.manager_history WHERE {_IS_OLD}),
    manager_picks AS (FROM main.manager_picks WHERE {_IS_OLD}),
    league_transactions AS (FROM main.league_transactions WHERE {_IS_OLD})
    {MANAGER_SUMMARY}
),
fresh AS ({MANAGER_SUMMARY}),
moved AS (FROM (FROM fresh EXCEPT FROM stored) SEMI JOIN stored USING (league_id, entry, event))
SELECT *, 'inserted' AS change FROM fresh ANTI JOIN stored USING (league_id, entry, event)
UNION ALL SELECT *, 'updated' FROM moved ANTI JOIN stored USING ({_METRIC_COLUMNS})
UNION ALL SELECT *, 'reranked' FROM moved SEMI JOIN stored USING ({_METRIC_COLUMNS})
UNION ALL SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM stored)
"""
