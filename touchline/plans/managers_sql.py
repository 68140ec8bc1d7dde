"""DuckDB reference queries for the manager reports."""

from touchline.plans.common_sql import (
    BENCHES,
    MEMBERS,
    SCORES,
    TRANSFER_COUNTS,
    mean_rank,
)

GAMEWEEK_METRICS = f"""(
    SELECT league_id, entry, event, points AS gw_points, total_points, points_on_bench,
        points_on_bench + points AS points_inc_bench,
        points_on_bench / nullif(points, 0) AS bench_points_div_total_points,
        nullif(attempted_transfers, 0) AS attempted_transfers,
        nullif(successful_transfers, 0) AS successful_transfers
    FROM {SCORES}
    LEFT JOIN {BENCHES} USING (league_id, entry, event)
    LEFT JOIN (FROM {TRANSFER_COUNTS} SEMI JOIN {MEMBERS} USING (league_id, entry))
        USING (league_id, entry, event)
)"""


def _build_rank_exprs(metric: str) -> str:
    gameweek_rank = f"coalesce({mean_rank('m.' + metric, 'league_id, event')}, 0)"
    season_rank = mean_rank(f"trunc(coalesce(m.{metric}, 0))::BIGINT", "league_id")
    gameweek_rank_column = (
        f"floor({gameweek_rank})::BIGINT AS gw_rank_by_gw"
        if metric == "gw_points"
        else f"{gameweek_rank} AS {metric}_rank_by_gw"
    )
    return f"coalesce(m.{metric}, 0) AS {metric}, {gameweek_rank_column}, floor({season_rank})::BIGINT AS {metric}_rank"


MANAGER_SUMMARY = f"""
SELECT * FROM (
    SELECT league_id, entry, event, {_build_rank_exprs("gw_points")}, {_build_rank_exprs("total_points")},
        {_build_rank_exprs("points_on_bench")}, {_build_rank_exprs("points_inc_bench")}, {_build_rank_exprs("bench_points_div_total_points")},
        {_build_rank_exprs("attempted_transfers")}, {_build_rank_exprs("successful_transfers")}
    FROM {GAMEWEEK_METRICS} m
)
JOIN {MEMBERS} USING (league_id, entry)
"""

_MEASURES = """gw_points points_on_bench points_inc_bench attempted_transfers successful_transfers gw_rank_by_gw
    total_points_rank_by_gw points_on_bench_rank_by_gw points_inc_bench_rank_by_gw
    bench_points_div_total_points_rank_by_gw attempted_transfers_rank_by_gw successful_transfers_rank_by_gw"""


def _build_statistic_exprs(name: str) -> str:
    sum_type = (
        "DOUBLE" if name.endswith("_by_gw") and name != "gw_rank_by_gw" else "BIGINT"
    )
    return f"""sum({name})::{sum_type} AS {name}_sum, max({name}) AS {name}_max, min({name}) AS {name}_min,
        avg({name}) AS {name}_mean, median({name}) AS {name}_median, count(DISTINCT {name}) AS {name}_nunique,
        stddev_samp({name}) AS {name}_std"""


MANAGER_STATISTICS = f"""
SELECT ['entry_event', 'entry', 'event'][grouping(entry, event) + 1] AS level, league_id, entry, event, manager,
    {", ".join(map(_build_statistic_exprs, _MEASURES.split()))}
FROM ({MANAGER_SUMMARY})
GROUP BY league_id, GROUPING SETS ((entry, manager, event), (entry, manager), (event))
"""

LEAGUE_STANDINGS = f"""
WITH weeks AS (
    SELECT *, max(points) OVER (PARTITION BY league_id, event) AS top,
        row_number() OVER (PARTITION BY league_id, entry ORDER BY event DESC) AS age
    FROM {SCORES} JOIN {MEMBERS} USING (league_id, entry)
),
managers AS (
    SELECT league_id, entry, manager, max(event) AS last_event, max(total_points) FILTER (age = 1) AS latest,
        count(*) FILTER (points > 0 AND points = top) AS gameweek_wins, avg(points) FILTER (age <= 5) AS form
    FROM weeks GROUP BY ALL
)
SELECT league_id, entry, manager, last_event, latest AS total_points,
    {mean_rank("latest", "league_id")} AS league_rank,
    max(latest) OVER (PARTITION BY league_id) - latest AS behind_leader, gameweek_wins, form
FROM managers
"""

ALL_PLAY_RECORD = f"""
WITH played AS (FROM {SCORES} QUALIFY bool_or(points <> 0) OVER (PARTITION BY league_id, event))
SELECT a.league_id, a.entry, count(DISTINCT a.event) AS gameweeks,
    count(*) FILTER (a.points > b.points) AS wins, count(*) FILTER (a.points = b.points) AS draws,
    count(*) FILTER (a.points < b.points) AS losses, (wins + draws / 2) / nullif(count(b.entry), 0) AS win_share
FROM played a LEFT JOIN played b ON a.league_id = b.league_id AND a.event = b.event AND a.entry <> b.entry
GROUP BY a.league_id, a.entry
"""

GAME_WIDE_RANKS = f"""
SELECT league_id, entry, event, points, {mean_rank("points")} AS overall_rank,
    floor(overall_rank)::BIGINT AS overall_rank_int, {mean_rank("points", "event")} AS gameweek_rank
FROM {SCORES}
"""
