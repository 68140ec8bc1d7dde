"""Expected results of the streaming queries, as DuckDB batch SQL over the full tables."""

from touchline.plans.common_sql import (
    MEMBERS,
    PICKS,
    SCORES,
    TRANSACTIONS,
    WEEKLY_POINTS,
    latest_valid_files,
    fields,
    items,
    mean_rank,
    total,
)
from touchline.plans.merges_sql import LATEST_PICKS, LATEST_SQUAD_FILES

SQUAD_OVERVIEW = f"""
WITH files AS (
    SELECT league_id, first_number AS entry, second_number AS event, file_id,
        coalesce(json_array_length(doc, '$.picks'), 0)::BIGINT AS pick_count,
        coalesce(json_array_length(doc, '$.subs'), 0)::BIGINT AS sub_count
    FROM {LATEST_SQUAD_FILES}
)
SELECT files.*, coalesce(string_agg(element, ',' ORDER BY slot, element) FILTER (slot <= 11), '') AS starters
FROM files LEFT JOIN {LATEST_PICKS} USING (league_id, entry, event) GROUP BY ALL
"""

STANDINGS = f"""
SELECT *, {mean_rank("total_points", "league_id")} AS league_rank
FROM (
    SELECT league_id, entry, max(event) AS last_event, arg_max(total_points, event) AS total_points,
        count(*) AS gameweeks, max(points) AS best_points, first(event ORDER BY points DESC, event) AS best_event
    FROM {SCORES} GROUP BY ALL
)
"""

SEASON_BENCH_TOTALS = f"""
SELECT league_id, entry, count(*) AS picks, {total("if(slot <= 11, points, 0)")} AS starter_points,
    {total("if(slot > 11, points, 0)")} AS points_on_bench,
    max(coalesce(points, 0)) FILTER (slot > 11) AS best_benched
FROM {PICKS} LEFT JOIN {WEEKLY_POINTS} USING (element, event) GROUP BY ALL
"""

SQUAD_CHANGES = """
WITH held AS (SELECT league_id, entry, event, element, min(slot) AS slot FROM manager_picks GROUP BY ALL),
steps AS (
    SELECT *, lag(event) OVER (PARTITION BY league_id, entry ORDER BY event) AS previous_event
    FROM (SELECT DISTINCT league_id, entry, event FROM held) QUALIFY previous_event IS NOT NULL
),
later AS (FROM steps JOIN held USING (league_id, entry, event)),
earlier AS (
    FROM steps JOIN (SELECT * RENAME (event AS previous_event, slot AS old_slot) FROM held)
    USING (league_id, entry, previous_event)
)
SELECT league_id, entry, event, previous_event, count(*) FILTER (old_slot IS NULL) AS players_in,
    count(*) FILTER (slot IS NULL) AS players_out, count(*) FILTER (old_slot > 11 AND slot <= 11) AS promoted
FROM later FULL JOIN earlier USING (league_id, entry, event, previous_event, element) GROUP BY ALL
"""

SEASON_TRANSFER_COUNTS = f"""
SELECT league_id, entry, manager, count(result) AS attempted_transfers,
    count(*) FILTER (result = 'a') AS successful_transfers, count(*) - count(result) AS pending_transfers,
    successful_transfers / nullif(attempted_transfers, 0) AS successful_proportion
FROM {TRANSACTIONS} JOIN {MEMBERS} USING (league_id, entry) GROUP BY league_id, entry, manager
"""

_UTC_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z"
_TIMESTAMPED_TRANSACTIONS = f"""(
    SELECT *, TRY_CAST(added AS TIMESTAMP) AS asked FROM {TRANSACTIONS}
    WHERE regexp_full_match(added, '{_UTC_TIMESTAMP_PATTERN}') AND asked IS NOT NULL
)"""

WAIVER_DEMAND = f"""
SELECT window_start, element_in, count(*) AS claims, count(*) FILTER (priority = 1) AS first_choices,
    count(*) FILTER (result = 'a') AS accepted
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, asked) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM {_TIMESTAMPED_TRANSACTIONS} WHERE kind = 'w'
)
GROUP BY ALL
"""

TRANSFER_SESSIONS = f"""
WITH marked AS (
    SELECT *, asked > lag(asked) OVER (PARTITION BY league_id, entry ORDER BY asked) + INTERVAL 30 MINUTES AS opens
    FROM {_TIMESTAMPED_TRANSACTIONS}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY league_id, entry ORDER BY asked) AS sitting FROM marked
)
SELECT league_id, entry, min(asked) AS session_start, max(asked) AS session_end, count(*) AS requests,
    count(*) FILTER (result = 'a') AS accepted
FROM numbered GROUP BY league_id, entry, sitting
"""

SIGNING_USAGE = f"""
SELECT id, league_id, entry, event, element_in, min(p.slot) AS slot,
    CASE WHEN min(p.slot) <= 11 THEN 'started' WHEN min(p.slot) > 11 THEN 'benched' ELSE 'absent' END AS usage
FROM {TRANSACTIONS}
LEFT JOIN (SELECT * RENAME (element AS element_in) FROM {PICKS}) p USING (league_id, entry, event, element_in)
WHERE result = 'a' GROUP BY id, league_id, entry, event, element_in
"""

LIVE_SCORES = f"""
WITH players AS (
    SELECT event, key, TRY_CAST(value ->> '$.stats.total_points' AS BIGINT) AS points,
        TRY_CAST(value ->> '$.stats.minutes' AS BIGINT) AS minutes
    FROM (
        SELECT first_number AS event, doc -> 'elements' AS listed
        FROM {latest_valid_files("gw_N.json", "elements", per="first_number")}
    ), json_each(listed)
    WHERE json_type(listed) = 'OBJECT'
),
scores AS (
    SELECT league_id, entry, s.event, {total("if(position <= 11, points, 0)")} AS live_points,
        {total("if(position > 11, points, 0)")} AS bench_points,
        count(*) FILTER (position <= 11 AND minutes > 0) AS starters_played
    FROM (SELECT file_id, league_id, first_number AS entry, second_number AS event FROM {LATEST_SQUAD_FILES}) s
    LEFT JOIN (SELECT file_id, {fields("element, position")} FROM {items(LATEST_SQUAD_FILES, "picks")}) USING (file_id)
    LEFT JOIN players p ON p.event = s.event AND p.key = element::TEXT
    GROUP BY ALL
)
SELECT *, {mean_rank("live_points", "league_id, event")} AS live_rank FROM scores
"""
