"""The row-level views in DuckDB SQL."""

from touchline.plans.common_sql import (
    MEMBERS,
    PICKS,
    PLAYERS,
    SCORES,
    TRANSACTIONS,
    TRANSFER_COUNTS,
    latest_valid_files,
    json_array_items,
)
from touchline.plans.extract_sql import AUTO_SUBS
from touchline.plans.managers_sql import GAMEWEEK_METRICS

DRAFT_BOARD = (
    "SELECT league_id, overall_pick, round, entry, element, was_auto FROM draft_choices"
)

CHOICES_WITH_CLUBS = f"""
SELECT d.id, league_id, entry, element, team_name, position
FROM draft_choices d LEFT JOIN {PLAYERS} p ON p.id = d.element
"""

MEMBER_NAMES = """
SELECT id, league_id, entry_id AS entry, entry_name, player_first_name, player_last_name,
    short_name AS manager, waiver_pick
FROM league_entries
"""

IDLE_MANAGERS = (
    f"SELECT * FROM {MEMBERS} ANTI JOIN league_transactions USING (league_id, entry)"
)

PICKS_WITHOUT_CAPTAINCY = (
    "SELECT league_id, entry, event, slot, element, fetched_at FROM manager_picks"
)

FLAGGED_STARTERS = "SELECT league_id, entry, event, slot, element, slot <= 11 AS started FROM manager_picks"

LABELLED_BENCH = """
SELECT league_id, entry, event, slot, element, CASE WHEN slot > 11 THEN 'Sub' END AS bench_label
FROM manager_picks
"""

LATEST_SQUADS = (
    f"SELECT * FROM {PICKS} WHERE event = (SELECT max(event) FROM manager_picks)"
)

PICKED_MATCHES = f"""
SELECT id AS history_id, league_id, entry, slot, slot <= 11 AS started, element, event, total_points
FROM player_history LEFT JOIN {PICKS} USING (element, event)
"""

UNSUCCESSFUL_WAIVERS = f"""
SELECT id, league_id, entry, event, element_in, element_out, result
FROM {TRANSACTIONS} WHERE kind = 'w' AND result IS DISTINCT FROM 'a'
"""

COMPLETED_SWAPS = f"""
SELECT id, league_id, entry, event, element_in, element_out, kind
FROM (SELECT id FROM {TRANSACTIONS}) LEFT JOIN (FROM {TRANSACTIONS} WHERE result = 'a') USING (id)
"""

NAMED_SWAPS = f"""
SELECT t.id, league_id, entry, event, element_in, element_out, i.web_name AS player_in, o.web_name AS player_out
FROM {TRANSACTIONS} t LEFT JOIN elements i ON i.id = element_in LEFT JOIN elements o ON o.id = element_out
"""

TRANSACTION_OUTCOMES = f"""
SELECT id, league_id, entry, event, result,
    CASE result WHEN 'a' THEN 'accepted' WHEN 'di' THEN 'in_unavailable' WHEN 'do' THEN 'out_unavailable' END
        AS outcome
FROM {TRANSACTIONS}
"""

ACQUISITIONS = f"""
SELECT id, league_id, entry, event, element_in AS element, 'transfer' AS route
FROM {TRANSACTIONS} WHERE result = 'a'
UNION ALL SELECT id, league_id, entry, NULL, element, 'draft' FROM draft_choices WHERE element IS NOT NULL
"""

REPORTED_SCORES = """
SELECT id, league_id, entry, event, points, total_points, coalesce(rank, 0) AS rank,
    coalesce(rank_sort, 0) AS rank_sort, coalesce(event_transfers, 0) AS event_transfers,
    coalesce(points_on_bench, 0) AS points_on_bench
FROM manager_history
"""

SCORES_WITH_TRANSFERS = f"SELECT * FROM {SCORES} LEFT JOIN {TRANSFER_COUNTS} USING (league_id, entry, event)"

SCORES_FROM_ZERO = f"""
SELECT *, false AS is_start FROM {SCORES}
UNION ALL SELECT DISTINCT league_id, entry, 0, 0, 0, true FROM manager_history
"""

WHOLE_SQUAD_POINTS = f"""
SELECT league_id, entry, event, gw_points, points_on_bench, points_inc_bench FROM {GAMEWEEK_METRICS}
"""

BENCH_RATIOS = f"""
SELECT league_id, entry, event, bench_points_div_total_points AS bench_ratio FROM {GAMEWEEK_METRICS}
"""

_DETAILS = latest_valid_files("league_manager_details.json", "league")
LEAGUE_NAMES = f"""
SELECT league_id, path, doc ->> '$.league.name' AS league_name,
    TRY_CAST(doc ->> '$.league.start_event' AS INT) AS start_event
FROM {_DETAILS}
"""

_LISTED_IDS = f"""list_transform({json_array_items("(doc -> 'league_entries')")}, lambda item: item ->> 'entry_id')"""
LEAGUE_ROSTERS = f"""
SELECT league_id, path, coalesce(array_to_string({_LISTED_IDS}, ','), '') AS entries FROM {_DETAILS}
"""

SUBSTITUTION_ORDER = f"""
SELECT league_id, entry, event, seq_per_wk_per_manager, element_in, element_out FROM ({AUTO_SUBS})
"""
