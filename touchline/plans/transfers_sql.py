"""The transfer reports in DuckDB SQL."""

from touchline.plans.common_sql import MEMBERS, TRANSACTIONS, WEEKLY_POINTS, total

_MEMBER_TRANSACTIONS = f"(FROM {TRANSACTIONS} JOIN {MEMBERS} USING (league_id, entry))"

TRANSFER_LOG = f"""
SELECT t.*, i.web_name AS player_in, o.web_name AS player_out
FROM {_MEMBER_TRANSACTIONS} t
LEFT JOIN elements i ON i.id = t.element_in
LEFT JOIN elements o ON o.id = t.element_out
"""

_COUNTS = "count(result) AS attempted_transfers, count(*) FILTER (result = 'a') AS successful_transfers"
TRANSFER_SUCCESS = f"""
SELECT *, successful_transfers / attempted_transfers AS successful_proportion
FROM (
    SELECT 'entry_event' AS level, league_id, entry, event, manager, {_COUNTS} FROM {_MEMBER_TRANSACTIONS} GROUP BY ALL
    UNION ALL SELECT 'entry', league_id, entry, NULL, manager, {_COUNTS} FROM {_MEMBER_TRANSACTIONS} GROUP BY ALL
    UNION ALL SELECT 'event', league_id, NULL, event, NULL, {_COUNTS} FROM {_MEMBER_TRANSACTIONS} GROUP BY ALL
)
WHERE successful_transfers > 0
"""

WAIVER_SUMMARY = f"""
WITH cells AS (
    SELECT league_id, entry, event, manager, count(*) FILTER (result = 'a') AS accepted,
        count(*) FILTER (result = 'di') AS in_unavailable, count(*) FILTER (result = 'do') AS out_unavailable
    FROM (SELECT DISTINCT league_id, entry, manager FROM {_MEMBER_TRANSACTIONS})
    JOIN (SELECT DISTINCT league_id, event FROM {_MEMBER_TRANSACTIONS}) USING (league_id)
    LEFT JOIN (FROM {TRANSACTIONS} WHERE kind = 'w' AND added IS NOT NULL) USING (league_id, entry, event)
    GROUP BY ALL
)
SELECT *, in_unavailable + out_unavailable AS failed,
    round_even(coalesce(accepted / nullif(accepted + failed, 0), 0) * 100, 0) / 100 AS accepted_ratio,
    round_even(coalesce(in_unavailable / nullif(accepted + in_unavailable, 0), 0) * 100, 0) / 100
        AS rejected_ratio
FROM cells
"""

CONTESTED_WAIVERS = f"""
SELECT c.*, coalesce(w.points, 0) AS points
FROM (
    SELECT league_id, event, element_in, count(*) AS claims, count(DISTINCT entry) AS claimants,
        arg_min(entry, id) FILTER (result = 'a') AS winner,
        count(DISTINCT entry) FILTER (result IN ('a', 'di')) - count(DISTINCT entry) FILTER (result = 'a')
            AS beaten
    FROM {TRANSACTIONS} WHERE kind = 'w' GROUP BY ALL HAVING claimants > 1
) c
LEFT JOIN {WEEKLY_POINTS} w ON w.element = c.element_in AND w.event = c.event
"""

_LOOKAHEAD_MATCHES = (
    "FROM player_history h WHERE h.event BETWEEN t.event AND t.event + 3 AND h.element"
)
TRANSFER_REGRET = f"""
SELECT * EXCLUDE (best_missed_match), points_out - points_in AS regret, best_missed_match,
    row_number() OVER (PARTITION BY league_id ORDER BY points_out - points_in DESC, id) AS regret_rank
FROM (
    SELECT id, league_id, entry, event, element_in, element_out,
        (SELECT {total("total_points")} {_LOOKAHEAD_MATCHES} = t.element_in) AS points_in,
        (SELECT {total("total_points")} {_LOOKAHEAD_MATCHES} = t.element_out) AS points_out,
        (SELECT max(total_points) {_LOOKAHEAD_MATCHES} = t.element_out) AS best_missed_match
    FROM {TRANSACTIONS} t WHERE result = 'a'
)
"""
