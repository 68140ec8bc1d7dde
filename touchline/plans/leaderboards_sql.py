"""DuckDB SQL for the standalone rankings."""

from touchline.plans.common_sql import SCORES, mean_rank
from touchline.plans.squads_sql import SQUAD_CANDIDATES
from touchline.plans.views_sql import SCORES_WITH_TRANSFERS

SCORES_BEST_FIRST = (
    f"SELECT * FROM {SCORES} ORDER BY points DESC, league_id, entry, event"
)

WEEKLY_PLACES = f"""
SELECT league_id, entry, event, points, {mean_rank("points", "league_id, event")} AS place FROM {SCORES}
"""

WHOLE_WEEKLY_PLACES = (
    f"SELECT * REPLACE (floor(place)::BIGINT AS place) FROM ({WEEKLY_PLACES})"
)

PERSONAL_WEEK_RANKS = f"""
SELECT *, row_number() OVER (PARTITION BY league_id, entry ORDER BY points DESC, event)::INT AS points_rank
FROM {SCORES}
"""

TRANSFER_ACTIVITY_RANKS = f"""
SELECT league_id, entry, event, attempted_transfers, successful_transfers,
    floor({mean_rank("coalesce(attempted_transfers, 0)", "league_id")})::BIGINT AS attempted_transfers_rank,
    floor({mean_rank("coalesce(successful_transfers, 0)", "league_id")})::BIGINT AS successful_transfers_rank
FROM ({SCORES_WITH_TRANSFERS})
"""

_CANDIDATES = f"""
SELECT league_id, entry, event, history_id, slot, element, position, total_points FROM {SQUAD_CANDIDATES}
"""
LINEUP_CORE = _CANDIDATES + "WHERE tier = 0"
LINEUP_CONTENDERS = _CANDIDATES + "WHERE tier < 2"
LINEUP_PLACES = _CANDIDATES + "WHERE ideal"
