"""The squad reports in DuckDB SQL."""

from touchline.plans.common_sql import (
    BENCHES,
    MEMBERS,
    PICKS,
    PLAYERS,
    TRANSACTIONS,
    WEEKLY_POINTS,
    fields,
    items,
    mean_rank,
    total,
    valid_files,
)
from touchline.plans.extract_sql import AUTO_SUBS

BENCH_POINTS = f"""
SELECT league_id, entry, event, manager, points_on_bench, bench_rank
FROM (SELECT *, {mean_rank("points_on_bench", "league_id, event")} AS bench_rank FROM {BENCHES})
JOIN {MEMBERS} USING (league_id, entry)
"""

_STAT_COLUMNS = "total_points minutes goals_scored assists clean_sheets goals_conceded yellow_cards saves bonus"
_SUMS = ", ".join(
    [
        *[f"{total(name)} AS {name}" for name in _STAT_COLUMNS.split()],
        "coalesce(sum(ict_index), 0) AS ict_index",
    ]
)
SQUAD_TOTALS = f"""
WITH pairs AS (
    SELECT unnest(['all', CASE WHEN slot <= 11 THEN 'played' ELSE 'subs' END]) AS scope, *
    FROM {PICKS} JOIN player_history USING (element, event)
)
SELECT scope, 'entry_event' AS level, league_id, entry, event, {_SUMS} FROM pairs GROUP BY ALL
UNION ALL SELECT scope, 'entry', league_id, entry, NULL, {_SUMS} FROM pairs GROUP BY ALL
UNION ALL SELECT scope, 'event', league_id, NULL, event, {_SUMS} FROM pairs WHERE scope <> 'all' GROUP BY ALL
UNION ALL SELECT 'all', 'event', NULL, NULL, event, {_SUMS} FROM player_history GROUP BY ALL
"""

AUTO_SUB_GAINS = f"""
SELECT league_id, entry, count(*) AS substitutions, count(DISTINCT event) AS gameweeks,
    {total("gain")} AS points_gained, max(gain) AS best_gain
FROM (
    SELECT s.*, coalesce(i.points, 0) - coalesce(o.points, 0) AS gain
    FROM ({AUTO_SUBS}) s
    LEFT JOIN {WEEKLY_POINTS} i ON i.element = s.element_in AND i.event = s.event
    LEFT JOIN {WEEKLY_POINTS} o ON o.element = s.element_out AND o.event = s.event
)
GROUP BY ALL
"""

_MATCHES = f"""(
    SELECT h.id AS history_id, h.element, h.event, h.total_points, p.web_name, p.team_short_name, p.position,
        p.total_points AS current_points
    FROM player_history h JOIN {PLAYERS} p ON p.id = h.element
)"""


def _lineup_selection_sql(candidates: str, partition_by: str, order: str) -> str:
    """Build a subquery adding ``position_rank``, ``tier`` (0 required, 1 eligible, 2 ineligible) and ``ideal``."""
    return f"""(
    SELECT *, tier < 2 AND row_number() OVER (PARTITION BY {partition_by} ORDER BY tier, {order}) <= 11 AS ideal
    FROM (
        SELECT *, row_number() OVER (PARTITION BY {partition_by}, position ORDER BY {order})::INT AS position_rank,
            CASE WHEN position_rank <= MAP {{'GKP': 1, 'DEF': 3, 'MID': 2, 'FWD': 1}}[position] THEN 0
                WHEN position_rank <= MAP {{'GKP': 1, 'DEF': 5, 'MID': 5, 'FWD': 3}}[position] THEN 1
                ELSE 2 END AS tier
        FROM {candidates}
    )
)"""


SQUAD_CANDIDATES = _lineup_selection_sql(
    f"{PICKS} JOIN {_MATCHES} USING (element, event)",
    "league_id, entry, event",
    "total_points DESC, history_id, slot",
)

BEST_LINEUP = f"""
SELECT league_id, entry, event, count(*)::INT AS places, {total("total_points")} AS best_points,
    concat_ws('-', count(*) FILTER (position = 'GKP'), count(*) FILTER (position = 'DEF'),
        count(*) FILTER (position = 'MID'), count(*) FILTER (position = 'FWD')) AS formation,
    string_agg(element, ',' ORDER BY element) AS lineup
FROM {SQUAD_CANDIDATES} WHERE ideal GROUP BY ALL
"""

_UNOWNED = f"""(SELECT DISTINCT league_id, event FROM manager_picks) JOIN {_MATCHES} USING (event)
    ANTI JOIN manager_picks USING (league_id, event, element)"""
BEST_FREE_AGENT_LINEUP = f"""
SELECT league_id, event, count(*) AS candidates, count(*) FILTER (ideal)::INT AS places,
    sum(total_points) FILTER (ideal)::BIGINT AS best_points,
    string_agg(element, ',' ORDER BY element) FILTER (ideal) AS lineup
FROM {_lineup_selection_sql(_UNOWNED, "league_id, event", "total_points DESC, history_id")}
WHERE position IN ('GKP', 'DEF', 'MID', 'FWD') GROUP BY ALL
"""

LINEUP_EFFICIENCY = f"""
WITH squads AS (
    SELECT league_id, entry, event, {total("CASE WHEN slot <= 11 THEN total_points END")} AS actual,
        {total("CASE WHEN ideal THEN total_points END")} AS best
    FROM {SQUAD_CANDIDATES} WHERE position IN ('GKP', 'DEF', 'MID', 'FWD') GROUP BY ALL
),
seasons AS (
    SELECT league_id, entry, count(*) AS gameweeks, {total("actual")} AS actual_points,
        {total("best")} AS best_points, count(*) FILTER (actual >= best) AS perfect_gameweeks
    FROM squads GROUP BY ALL
)
SELECT *, CASE WHEN best_points > 0 THEN actual_points / best_points END AS efficiency,
    {mean_rank("(best_points - actual_points)", "league_id")} AS regret_rank
FROM seasons
"""

POSITION_RANKS = f"""
SELECT league_id, entry, event, slot, history_id, element, position, total_points, position_rank
FROM {SQUAD_CANDIDATES} WHERE position IS NOT NULL
"""

OWNERSHIP_HISTORY = f"""
SELECT history_id, league_id, entry, slot, element, event, total_points, slot <= 11 AS started,
    web_name, team_short_name, position, current_points
FROM {_MATCHES} LEFT JOIN {PICKS} USING (element, event)
"""

ANNOTATED_HISTORY = f"""
SELECT history_id, league_id, entry, slot, element, event, total_points, started, manager,
    web_name, team_short_name, position, current_points, ideal
FROM ({OWNERSHIP_HISTORY})
LEFT JOIN (SELECT history_id, league_id, entry, slot, ideal FROM {SQUAD_CANDIDATES})
    USING (history_id, league_id, entry, slot)
LEFT JOIN {MEMBERS} USING (league_id, entry)
"""

CURRENT_OWNERS = f"""
SELECT league_id, element, event, entry, manager, web_name
FROM (
    SELECT league_id, element, event, web_name, min(entry) AS entry
    FROM manager_picks JOIN {_MATCHES} USING (element, event)
    WHERE event = (SELECT max(event) FROM {_MATCHES}) GROUP BY ALL
)
LEFT JOIN {MEMBERS} USING (league_id, entry)
"""

OWNERSHIP_SPELLS = f"""
WITH weeks AS (
    SELECT league_id, entry, element, event, min(slot) <= 11 AS started FROM manager_picks GROUP BY ALL
),
marked AS (
    SELECT *, lag(event) OVER (PARTITION BY league_id, entry, element ORDER BY event) <> event - 1 AS returns,
        max(event) OVER (PARTITION BY league_id, entry) AS latest
    FROM weeks LEFT JOIN {WEEKLY_POINTS} USING (element, event)
),
numbered AS (
    SELECT *, count(*) FILTER (returns) OVER (PARTITION BY league_id, entry, element ORDER BY event) AS spell
    FROM marked
)
SELECT league_id, entry, element, min(event) AS first_event, max(event) AS last_event,
    count(*) FILTER (started) AS starts, {total("CASE WHEN started THEN points END")} AS started_points,
    {total("CASE WHEN NOT started THEN points END")} AS benched_points, bool_or(event = latest) AS is_open
FROM numbered GROUP BY league_id, entry, element, spell
"""

POINTS_BY_ORIGIN = f"""
WITH starts AS (
    SELECT p.*,
        (SELECT first(t.kind ORDER BY t.event DESC, t.id DESC) FROM {TRANSACTIONS} t
            WHERE t.league_id = p.league_id AND t.entry = p.entry AND t.element_in = p.element
            AND t.result = 'a' AND t.event <= p.event) AS kind,
        EXISTS (FROM draft_choices d
            WHERE d.league_id = p.league_id AND d.entry = p.entry AND d.element = p.element) AS drafted
    FROM {PICKS} p WHERE slot <= 11
)
SELECT league_id, entry,
    CASE WHEN kind = 'w' THEN 'waiver' WHEN kind = 'f' THEN 'free_agent'
        WHEN kind IS NULL AND drafted THEN 'draft' ELSE 'other' END AS origin,
    count(*) AS starts, count(DISTINCT element) AS players, {total("points")} AS points
FROM starts LEFT JOIN {WEEKLY_POINTS} USING (element, event) GROUP BY ALL
"""

_SNAPSHOTS = valid_files("player_ownership.json", "element_status")
OWNERSHIP_SNAPSHOT_CHANGES = f"""
WITH steps AS (
    SELECT file_id, league_id,
        lag(file_id) OVER (PARTITION BY league_id, path ORDER BY fetched_at, file_id) AS earlier
    FROM {_SNAPSHOTS} QUALIFY earlier IS NOT NULL
),
owners AS (
    SELECT file_id AS snapshot, element, min(owner) AS owner
    FROM (SELECT file_id, {fields("element, owner")} FROM {items(_SNAPSHOTS, "element_status")})
    WHERE element IS NOT NULL GROUP BY ALL
)
SELECT file_id, element, league_id, old_owner, new_owner,
    CASE WHEN old_owner IS NULL THEN 'signed' WHEN new_owner IS NULL THEN 'released' ELSE 'moved' END AS change
FROM (SELECT file_id, league_id, element, owner AS old_owner FROM steps JOIN owners ON snapshot = earlier)
FULL JOIN (SELECT file_id, league_id, element, owner AS new_owner FROM steps JOIN owners ON snapshot = file_id)
    USING (file_id, league_id, element)
WHERE old_owner IS DISTINCT FROM new_owner
"""

FIXTURE_OUTLOOK = f"""
WITH squads AS (
    SELECT DISTINCT league_id, entry, element FROM manager_picks
    QUALIFY event = max(event) OVER (PARTITION BY league_id, entry)
),
weeks AS (
    SELECT *, (SELECT count(*) FROM fixture_list f WHERE f.event = s.event AND team IN (team_h, team_a)) AS games
    FROM (SELECT *, unnest(range((SELECT max(event) + 1 FROM manager_picks), 39))::INT AS event FROM squads) s
    LEFT JOIN {PLAYERS} ON id = element
),
counted AS (
    SELECT league_id, entry, event, sum(games)::BIGINT AS matches, count(*) FILTER (games = 0) AS blank_players,
        count(*) FILTER (games > 1) AS double_players,
        count(*) FILTER (games > 0 AND position = 'GKP') AS gkp,
        count(*) FILTER (games > 0 AND position = 'DEF') AS def,
        count(*) FILTER (games > 0 AND position = 'MID') AS mid,
        count(*) FILTER (games > 0 AND position = 'FWD') AS fwd
    FROM weeks GROUP BY ALL
)
SELECT * EXCLUDE (gkp, def, mid, fwd), EXISTS (
    FROM range(3, 6) AS _(d), range(2, 6) AS __(m)
    WHERE 10 - d - m BETWEEN 1 AND 3 AND gkp >= 1 AND def >= d AND mid >= m AND fwd >= 10 - d - m
) AS can_field_side
FROM counted
"""
