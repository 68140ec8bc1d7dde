"""DuckDB SQL for the analysis job's control totals and the per-measure totals."""

from touchline.plans import (
    draft_sql,
    managers_sql,
    players_sql,
    squads_sql,
    transfers_sql,
)
from touchline.plans.common_sql import PICKS, PLAYERS, control_totals

_NULL_LEAGUE_TEMPLATE = "SELECT *, NULL::BIGINT AS league_id FROM ({})"

ANALYSIS_CONTROL_TOTALS = control_totals(
    annotated_players=(
        _NULL_LEAGUE_TEMPLATE.format(players_sql.ANNOTATED_PLAYERS),
        "total_points",
    ),
    player_totals=(
        _NULL_LEAGUE_TEMPLATE.format(players_sql.PLAYER_TOTALS),
        "total_points",
    ),
    squad_totals=(squads_sql.SQUAD_TOTALS, "total_points"),
    annotated_history=(
        squads_sql.ANNOTATED_HISTORY,
        "CASE WHEN ideal THEN total_points END",
    ),
    transfer_log=(transfers_sql.TRANSFER_LOG, "event"),
    transfer_success=(transfers_sql.TRANSFER_SUCCESS, "successful_transfers"),
    waiver_summary=(transfers_sql.WAIVER_SUMMARY, "failed"),
    manager_summary=(managers_sql.MANAGER_SUMMARY, "points_inc_bench_rank"),
    manager_statistics=(managers_sql.MANAGER_STATISTICS, "gw_points_nunique"),
    draft_review=(draft_sql.DRAFT_REVIEW, "current_points"),
    draft_totals_by_manager=(draft_sql.DRAFT_TOTALS_BY_MANAGER, "auto_picks"),
    draft_totals_by_round=(draft_sql.DRAFT_TOTALS_BY_ROUND, "current_points"),
)


def _unpivot_measures(table: str, measures: str) -> str:
    names = measures.split()
    values = ", ".join(f"coalesce({name}, 0)::DOUBLE" for name in names)
    return f"(SELECT *, unnest({names}) AS measure, unnest([{values}]) AS value FROM {table})"


_COMMON_MEASURES = "id total_points minutes goals_scored assists bonus ict_index"
_MATCH_MEASURES = (
    "element event fixture opponent_team clean_sheets goals_conceded yellow_cards saves"
)
MEASURE_TOTALS = f"""
WITH players AS {_unpivot_measures(PLAYERS, f"{_COMMON_MEASURES} team element_type draft_rank")},
matches AS {_unpivot_measures("player_history", f"{_COMMON_MEASURES} {_MATCH_MEASURES}")},
pairs AS (
    SELECT unnest(['all', if(slot <= 11, 'played', 'subs')]) AS scope, league_id, entry, event, measure, value
    FROM {PICKS} JOIN matches USING (element, event)
),
totals AS (
    SELECT scope, 'entry' AS level, league_id, measure, sum(value) AS total FROM pairs GROUP BY 1, 3, 4, entry
    UNION ALL SELECT scope, 'entry_event', league_id, measure, sum(value) FROM pairs GROUP BY 1, 3, 4, entry, event
    UNION ALL SELECT scope, 'event', league_id, measure, sum(value) FROM pairs
        WHERE scope <> 'all' GROUP BY 1, 3, 4, event
    UNION ALL SELECT 'all', 'event', NULL, measure, sum(value) FROM matches GROUP BY 4, event
    UNION ALL SELECT 'players', 'position', NULL, measure, sum(value) FROM players
        WHERE position IS NOT NULL GROUP BY 4, position
    UNION ALL SELECT 'players', 'team_name', NULL, measure, sum(value) FROM players
        WHERE team_name IS NOT NULL GROUP BY 4, team_name
    UNION ALL SELECT 'players', 'position_team_name', NULL, measure, sum(value) FROM players
        WHERE position IS NOT NULL AND team_name IS NOT NULL GROUP BY 4, position, team_name
)
SELECT scope, level, league_id, measure, count(*) AS group_count, sum(total) AS total_sum, min(total) AS total_min,
    max(total) AS total_max
FROM totals WHERE measure <> 'event' OR level = 'entry' GROUP BY ALL
"""
