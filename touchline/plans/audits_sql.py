"""DuckDB reference queries for the data quality reports."""

from touchline.plans.common_sql import (
    MEMBERS,
    PICKS,
    PLAYERS,
    SCORES,
    TRANSACTIONS,
    WEEKLY_POINTS,
    total,
)

MANAGER_SCORE_RECONCILIATION = f"""
WITH sides AS (
    SELECT league_id, entry, event, {total("CASE WHEN slot <= 11 THEN points END")} AS lineup_points
    FROM {PICKS} LEFT JOIN {WEEKLY_POINTS} USING (element, event) GROUP BY ALL
)
SELECT league_id, entry, event, points, lineup_points, total_points,
    sum(points) OVER (PARTITION BY league_id, entry ORDER BY event)::BIGINT AS running_points,
    coalesce(lineup_points <> points, false) AS lineup_differs, running_points <> total_points AS total_differs
FROM {SCORES} LEFT JOIN sides USING (league_id, entry, event)
QUALIFY lineup_differs OR total_differs
"""

PLAYER_POINTS_RECONCILIATION = f"""
SELECT *, reported_points - match_points AS difference,
    CASE WHEN element NOT IN (SELECT id FROM elements) THEN 'unlisted'
        WHEN reported_points IS NULL THEN 'no_total' WHEN matches = 0 THEN 'no_history'
        WHEN difference <> 0 THEN 'differs' ELSE 'ok' END AS status
FROM (
    SELECT coalesce(e.id, h.element) AS element, e.total_points AS reported_points, count(h.id) AS matches,
        {total("h.total_points")} AS match_points
    FROM elements e FULL JOIN player_history h ON h.element = e.id GROUP BY ALL
)
"""

ZERO_GAMEWEEKS = """
SELECT *, match_rows = 0 AS cancelled
FROM (
    SELECT league_id, event, count(DISTINCT entry) AS managers,
        (SELECT count(*) FROM player_history p WHERE p.event = h.event) AS match_rows
    FROM manager_history h GROUP BY league_id, event HAVING bool_and(points = 0)
)
"""

FAULTY_SQUADS = f"""
WITH slots AS (
    SELECT league_id, entry, event, slot, element, position, count(*) AS copies
    FROM manager_picks LEFT JOIN {PLAYERS} p ON p.id = element AND position IN ('GKP', 'DEF', 'MID', 'FWD')
    GROUP BY ALL
)
SELECT league_id, entry, event, count(*) AS picks, {total("copies - 1")} AS repeated_rows,
    count(*) - count(position) AS unknown_players, list(slot ORDER BY slot) <> range(1, 16) AS bad_slots,
    count(DISTINCT element) < count(*) AS repeated_player,
    NOT (count(*) FILTER (slot <= 11) = 11 AND count(position) FILTER (slot <= 11) = 11
        AND count(*) FILTER (slot <= 11 AND position = 'GKP') = 1
        AND count(*) FILTER (slot <= 11 AND position = 'DEF') BETWEEN 3 AND 5
        AND count(*) FILTER (slot <= 11 AND position = 'MID') BETWEEN 2 AND 5
        AND count(*) FILTER (slot <= 11 AND position = 'FWD') BETWEEN 1 AND 3) AS bad_formation
FROM slots GROUP BY league_id, entry, event
HAVING repeated_rows > 0 OR unknown_players > 0 OR bad_slots OR repeated_player OR bad_formation
"""


def _build_orphan_keys_sql(source_column: str) -> str:
    table, column = source_column.split(".")
    league_id_expr = "NULL::BIGINT" if table == "player_history" else "league_id"
    parent_lookup = f"elements k WHERE k.id = t.{column}"
    if column == "entry":
        parent_lookup = (
            f"{MEMBERS} k WHERE k.league_id = t.league_id AND k.entry = t.entry"
        )
    return f"""
SELECT '{source_column}' AS source_column, {league_id_expr} AS league_id, {column} AS missing_id, count(*) AS row_count
FROM (SELECT DISTINCT * FROM {table}) t WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {parent_lookup}) GROUP BY ALL
"""


_FOREIGN_KEY_COLUMNS = """player_history.element manager_picks.element league_transactions.element_in
    league_transactions.element_out draft_choices.element manager_picks.entry manager_history.entry
    league_transactions.entry draft_choices.entry"""
ORPHAN_KEYS = "UNION ALL".join(
    map(_build_orphan_keys_sql, _FOREIGN_KEY_COLUMNS.split())
)

SQUAD_REPLAY_DIFFERENCES = f"""
WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, entry ORDER BY event, id) AS turn
    FROM {TRANSACTIONS} WHERE result = 'a'
),
states AS (
    SELECT league_id, entry, 0::BIGINT AS turn, NULL::INT AS since,
        coalesce(list(element) FILTER (element IS NOT NULL), []) AS held
    FROM (SELECT DISTINCT league_id, entry FROM manager_picks) LEFT JOIN draft_choices USING (league_id, entry)
    GROUP BY league_id, entry
    UNION ALL
    SELECT s.league_id, s.entry, m.turn, m.event,
        list_append(list_filter(held, lambda element: element <> element_out), element_in)
    FROM states s JOIN moves m ON m.league_id = s.league_id AND m.entry = s.entry AND m.turn = s.turn + 1
),
expected AS (
    SELECT league_id, entry, event, unnest(arg_max(held, turn)) AS element
    FROM (SELECT DISTINCT league_id, entry, event FROM manager_picks) JOIN states USING (league_id, entry)
    WHERE since IS NULL OR since <= event GROUP BY league_id, entry, event
),
picked AS (SELECT league_id, entry, event, element FROM manager_picks)
SELECT *, 'unexpected' AS problem FROM (FROM picked EXCEPT FROM expected)
UNION ALL SELECT *, 'missing' FROM (FROM expected EXCEPT FROM picked)
"""
