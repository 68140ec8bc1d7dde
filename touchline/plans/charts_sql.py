"""DuckDB reference queries for the chart tables."""

from touchline.plans.common_sql import MEMBERS, SCORES, control_totals, mean_rank
from touchline.plans.managers_sql import GAMEWEEK_METRICS, MANAGER_SUMMARY

LISTED_SCORES = f"""
SELECT league_id, entry, event, points AS gw_points, total_points, manager
FROM {SCORES} JOIN {MEMBERS} USING (league_id, entry)
"""


def pivot_gameweeks_sql(value: str) -> str:
    return ", ".join(
        f"max({value}) FILTER (event = {event}) AS gw_{event}" for event in range(1, 39)
    )


MANAGER_HEATMAP = f"""
SELECT league_id, entry, metric, manager, {pivot_gameweeks_sql("coalesce(cell, 0)")}
FROM (
    SELECT *,
        unnest(['gw_points', 'points_on_bench', 'attempted_transfers', 'successful_transfers']) AS metric,
        unnest([gw_points, points_on_bench, attempted_transfers, successful_transfers]) AS cell
    FROM {GAMEWEEK_METRICS} JOIN {MEMBERS} USING (league_id, entry)
)
GROUP BY ALL
"""

POINTS_RACE = f"""
SELECT league_id, entry, event, false AS is_start, manager, total_points FROM ({LISTED_SCORES})
UNION ALL SELECT DISTINCT league_id, entry, 0, true, manager, 0 FROM ({LISTED_SCORES})
"""

RANK_RACE = f"""
SELECT league_id, entry, event, manager, total_points, total_points_rank_by_gw
FROM (SELECT *, {mean_rank("total_points", "league_id, event")} AS total_points_rank_by_gw FROM {SCORES})
JOIN {MEMBERS} USING (league_id, entry)
"""


def build_histogram_sql(scores_sql: str, group_by: str) -> str:
    """Build a query for histograms of the ``points`` column of ``scores_sql``, one per ``group_by`` value."""
    return f"""
WITH scores AS ({scores_sql}),
shapes AS (
    SELECT {group_by}, count(*) AS n, min(points) AS low, max(points) - low AS span,
        quantile_cont(points, 0.75) - quantile_cont(points, 0.25) AS iqr,
        if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * iqr, 0)) - 1e-9))::INT AS bins
    FROM scores GROUP BY {group_by}
)
SELECT {group_by}, bin, low + if(span = 0, -0.5, (bin - 1) * span / bins) AS lower_edge,
    low + if(span = 0, 0.5, bin * span / bins) AS upper_edge,
    count(*) FILTER ((points - low) * bins >= (bin - 1) * span
        AND ((points - low) * bins < bin * span OR bin = bins)) AS frequency
FROM (SELECT *, unnest(range(1, bins + 1))::INT AS bin FROM shapes) JOIN scores USING ({group_by})
GROUP BY ALL
"""


SCORE_DISTRIBUTION = build_histogram_sql(
    f"SELECT league_id, gw_points AS points FROM ({LISTED_SCORES}) WHERE event <> 7",
    "league_id",
)

PLAYER_OWNERSHIP_TIMELINE = f"""
WITH weeks AS (
    SELECT event, web_name, avg(h.total_points) AS points
    FROM player_history h JOIN elements e ON e.id = h.element WHERE element = 30 GROUP BY ALL
),
owners AS (SELECT league_id, event, entry, min(slot) AS slot FROM manager_picks WHERE element = 30 GROUP BY ALL)
SELECT league_id, event, entry, web_name, coalesce(manager, 'None') AS manager, points,
    CASE WHEN slot > 11 THEN 'Sub' END AS bench_label
FROM (SELECT *, unnest((SELECT list(DISTINCT league_id) FROM league_entries)) AS league_id FROM weeks)
LEFT JOIN owners USING (league_id, event)
LEFT JOIN {MEMBERS} USING (league_id, entry)
"""

CHART_CONTROL_TOTALS = control_totals(
    manager_heatmap=(
        MANAGER_HEATMAP,
        f"list_sum([{', '.join(f'gw_{event}' for event in range(1, 39))}])",
    ),
    points_race=(POINTS_RACE, "total_points"),
    rank_race=(RANK_RACE, "2 * total_points_rank_by_gw"),
    score_distribution=(SCORE_DISTRIBUTION, "bin * frequency"),
)

SUMMARY_LINES = f"""
SELECT column_name, league_id, entry, event, manager, value, contains(column_name, '_rank_') AS inverted
FROM (
    UNPIVOT (
        SELECT league_id, entry, event, manager, COLUMNS(* EXCLUDE (league_id, entry, event, manager))::DOUBLE
        FROM ({MANAGER_SUMMARY})
    ) ON COLUMNS(* EXCLUDE (league_id, entry, event, manager)) INTO NAME column_name VALUE value
)
"""
