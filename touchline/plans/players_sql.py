"""DuckDB reference queries for the player reports."""

from touchline.plans.common_sql import PLAYERS, total

ANNOTATED_PLAYERS = f"SELECT * FROM {PLAYERS}"

_SUM_EXPRS = ", ".join(
    [
        f"{total(name)} AS {name}"
        for name in ("total_points", "minutes", "goals_scored", "assists", "bonus")
    ]
    + ["coalesce(sum(ict_index), 0) AS ict_index"]
)
PLAYER_TOTALS = f"""
SELECT 'position_team_name' AS level, position, team_name, {_SUM_EXPRS}
FROM {PLAYERS} WHERE position IS NOT NULL AND team_name IS NOT NULL GROUP BY position, team_name
UNION ALL SELECT 'position', position, NULL, {_SUM_EXPRS} FROM {PLAYERS} WHERE position IS NOT NULL GROUP BY 2
UNION ALL SELECT 'team_name', NULL, team_name, {_SUM_EXPRS} FROM {PLAYERS} WHERE team_name IS NOT NULL GROUP BY 3
"""

PLAYER_OWNERSHIP_RATES = """
WITH weeks AS (SELECT event, count(DISTINCT league_id) AS leagues FROM manager_picks GROUP BY ALL),
held AS (
    SELECT element, event, count(DISTINCT league_id) AS owning_leagues,
        count(DISTINCT (league_id, entry)) AS owners,
        count(DISTINCT (league_id, entry)) FILTER (slot <= 11) AS starters
    FROM manager_picks GROUP BY ALL
),
rates AS (
    SELECT element, event, web_name, coalesce(owning_leagues, 0) AS leagues_owning,
        coalesce(owners, 0) AS managers_owning, coalesce(starters, 0) AS managers_starting,
        leagues_owning / leagues AS ownership_rate
    FROM (SELECT id AS element, web_name, unnest((SELECT list(event) FROM weeks)) AS event FROM elements)
    JOIN weeks USING (event) LEFT JOIN held USING (element, event)
)
SELECT *, ownership_rate - lag(ownership_rate) OVER (PARTITION BY element ORDER BY event) AS rate_change
FROM rates
"""

EXACT_PLAYER_OWNERS = """
SELECT element, event, count(DISTINCT (league_id, entry)) AS managers, count(DISTINCT league_id) AS leagues
FROM manager_picks GROUP BY GROUPING SETS ((element, event), (element))
"""

FREQUENT_PLAYER_PAIRS = """
WITH held AS (SELECT DISTINCT league_id, entry, event, element FROM manager_picks),
pairs AS (
    SELECT a.element AS element_a, b.element AS element_b, count(*) AS squads
    FROM held a JOIN held b USING (league_id, entry, event) WHERE a.element < b.element GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT (league_id, entry, event)) FROM held) AS total_squads
FROM pairs WHERE 100 * squads >= total_squads
"""
