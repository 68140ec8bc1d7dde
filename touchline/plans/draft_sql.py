"""DuckDB SQL for the draft reports."""

from touchline.plans.common_sql import MEMBERS, TRANSACTIONS, mean_rank, total
from touchline.plans.squads_sql import CURRENT_OWNERS

_RANKED_PICKS = f"""(
    SELECT d.*, e.web_name AS player, e.total_points AS current_points,
        {mean_rank("e.total_points", "league_id")} AS current_points_rank
    FROM draft_choices d LEFT JOIN elements e ON e.id = d.element
)"""

DRAFT_REVIEW = f"""
SELECT id, league_id, entry, element, round, was_auto, player, current_points, current_points_rank,
    manager AS original_owner, current_owner
FROM {_RANKED_PICKS}
LEFT JOIN {MEMBERS} USING (league_id, entry)
LEFT JOIN (SELECT league_id, element, manager AS current_owner FROM ({CURRENT_OWNERS})) USING (league_id, element)
"""

_COUNT_EXPRS = "count(*) AS picks, count(*) FILTER (was_auto) AS auto_picks"
_SUM_EXPRS = f"""{total("current_points")} AS current_points,
    coalesce(sum(current_points_rank), 0) AS current_points_rank"""

DRAFT_TOTALS_BY_MANAGER = f"""
SELECT league_id, entry, min(player_last_name) AS player_last_name, {_COUNT_EXPRS}, {total("round")} AS round_sum,
    {_SUM_EXPRS}
FROM {_RANKED_PICKS} GROUP BY ALL
"""

DRAFT_TOTALS_BY_ROUND = f"SELECT league_id, round, {_COUNT_EXPRS}, {_SUM_EXPRS} FROM {_RANKED_PICKS} GROUP BY ALL"

DRAFT_POSITION_VALUE = f"""
SELECT *, {mean_rank("(-median_pick)")} AS pick_rank, {mean_rank("current_points")} AS points_rank,
    pick_rank - points_rank AS value
FROM (
    SELECT element, web_name, count(*) AS times_drafted, count(DISTINCT league_id) AS leagues,
        count(*) FILTER (was_auto) AS auto_picks, avg(overall_pick) AS mean_pick,
        median(overall_pick) AS median_pick, total_points AS current_points
    FROM draft_choices d JOIN elements e ON e.id = d.element GROUP BY ALL
)
"""

REPLACEMENT_CHAINS = f"""
WITH RECURSIVE moves AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, entry ORDER BY event, id) AS turn
    FROM {TRANSACTIONS} WHERE result = 'a'
),
walk AS (
    SELECT id AS choice_id, league_id, entry, element, 0 AS hops, element AS final_element,
        NULL::INT AS last_event, 0::BIGINT AS turn
    FROM draft_choices WHERE element IS NOT NULL
    UNION ALL
    SELECT choice_id, w.league_id, w.entry, element, hops + (element_out = final_element)::INT,
        if(element_out = final_element, element_in, final_element),
        if(element_out = final_element, event, last_event), m.turn
    FROM walk w JOIN moves m ON m.league_id = w.league_id AND m.entry = w.entry AND m.turn = w.turn + 1
)
SELECT * EXCLUDE (turn) FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY choice_id)
"""
