"""Simple aggregations of scores, transactions and draft picks in DuckDB SQL."""

from touchline.plans.charts_sql import pivot_gameweeks_sql, build_histogram_sql
from touchline.plans.common_sql import SCORES, TRANSACTIONS, TRANSFER_COUNTS, total


def _profile_sql(level: str) -> str:
    group_keys = level.split("_")
    key_projection = ", ".join(
        key if key in group_keys else f"NULL AS {key}"
        for key in ("event", "kind", "result")
    )
    return f"""
SELECT '{level}' AS level, {key_projection}, count(priority) AS priority_count, {total("priority")} AS priority_sum,
    count(DISTINCT priority) AS priority_nunique, min(priority) AS priority_min, max(priority) AS priority_max,
    avg(priority) AS priority_mean, median(priority) AS priority_median, stddev_samp(priority) AS priority_std,
    count(DISTINCT entry) AS entry_nunique, count(DISTINCT added) AS added_nunique
FROM {TRANSACTIONS} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in group_keys)} GROUP BY {", ".join(group_keys)}
"""


_LEVELS = "event_kind_result event_kind event_result kind_result event kind result"
TRANSACTION_PROFILE = "UNION ALL".join(map(_profile_sql, _LEVELS.split()))

LEAGUE_WEEK_POINTS = f"SELECT league_id, event, {total('points')} AS points_sum FROM {SCORES} GROUP BY ALL"

WEEKLY_LOWS = f"""
SELECT league_id, event, min(points) AS points_min, min(total_points) AS total_points_min
FROM {SCORES} GROUP BY ALL
"""

WEEKLY_MEDIANS = f"""
SELECT league_id, event, median(points) AS points_median, median(total_points) AS total_points_median
FROM {SCORES} GROUP BY ALL
"""

LEAGUE_MEAN_SCORES = (
    f"SELECT league_id, avg(points) AS points_mean FROM {SCORES} GROUP BY ALL"
)

PERSONAL_BESTS = f"""
SELECT league_id, entry, max(points) AS points_max, max(total_points) AS total_points_max
FROM {SCORES} GROUP BY ALL
"""

SCORE_VOLATILITY = f"SELECT league_id, entry, stddev_samp(points) AS points_std FROM {SCORES} GROUP BY ALL"

TYPICAL_SCORES = f"""
SELECT league_id, entry, trunc(avg(points))::BIGINT AS typical_points FROM {SCORES} GROUP BY ALL
"""

GAME_RECORDS = """
SELECT max(event) AS event, max(points) AS points, max(total_points) AS total_points FROM manager_history
"""

TOTAL_POINTS_GRID = f"SELECT league_id, entry, {pivot_gameweeks_sql('total_points')} FROM {SCORES} GROUP BY ALL"

WEEKLY_SCORE_HISTOGRAMS = build_histogram_sql(
    f"SELECT event, points FROM {SCORES}", "event"
)

TRANSACTION_COMPLETENESS = f"""
SELECT league_id, count(id) AS id_count, count(result) AS result_count, count(priority) AS priority_count,
    count(added) AS added_count
FROM {TRANSACTIONS} GROUP BY ALL
"""

TRANSFER_VARIETY = """
SELECT league_id, entry, count(DISTINCT event) AS event_nunique, count(DISTINCT element_in) AS element_in_nunique,
    count(DISTINCT element_out) AS element_out_nunique, count(DISTINCT kind) AS kind_nunique,
    count(DISTINCT result) AS result_nunique
FROM league_transactions GROUP BY ALL
"""

TRADING_GAMEWEEKS = "SELECT DISTINCT league_id, event FROM league_transactions"

ACTIVITY_GRID = f"""
SELECT league_id, entry, event, coalesce(attempted_transfers, 0) AS attempted_transfers,
    coalesce(successful_transfers, 0) AS successful_transfers
FROM (SELECT DISTINCT league_id, entry FROM league_transactions) JOIN ({TRADING_GAMEWEEKS}) USING (league_id)
LEFT JOIN {TRANSFER_COUNTS} USING (league_id, entry, event)
"""

WEEKLY_RESULTS = f"""
SELECT league_id, event, count(*) FILTER (result = 'a') AS accepted,
    count(*) FILTER (result = 'di') AS in_unavailable, count(*) FILTER (result = 'do') AS out_unavailable
FROM {TRANSACTIONS} GROUP BY ALL
"""

SUCCESS_BY_PLAYER = f"""
SELECT * FROM (SELECT element_in, count(result) AS attempted_transfers FROM {TRANSACTIONS} GROUP BY ALL)
JOIN (SELECT element_in, count(*) AS successful_transfers FROM {TRANSACTIONS} WHERE result = 'a' GROUP BY ALL)
    USING (element_in)
"""

WAIVER_ACCEPTANCE = f"""
SELECT league_id, entry,
    round_even(count(*) FILTER (result = 'a') / nullif(count(result), 0) * 100, 0) / 100 AS accepted_ratio
FROM {TRANSACTIONS} WHERE kind = 'w' GROUP BY ALL
"""

FIRST_SIGNINGS = f"""
SELECT DISTINCT ON (league_id, entry) id, league_id, entry, event, element_in, element_out
FROM {TRANSACTIONS} WHERE result = 'a' ORDER BY event, id
"""

AUTO_PICK_COUNTS = """
SELECT league_id, count(*) AS picks, count(*) FILTER (was_auto) AS auto_picks FROM draft_choices GROUP BY ALL
"""

OPENING_CHOICES = """
SELECT league_id, entry, first(element ORDER BY overall_pick, id) AS element FROM draft_choices GROUP BY ALL
"""
