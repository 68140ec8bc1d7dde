"""Chart data for use with any plotting tool. This module does no rendering.

``summary`` is the manager summary, or any table with its key, ``manager`` and the required columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lit, posexplode

from touchline.analytics.basics import members
from touchline.analytics.managers import SUMMARY_COLUMNS
from touchline.functions.game import bench_label
from touchline.operators.histogram import histogram
from touchline.operators.joins import join_summary
from touchline.operators.reshape import (
    expand_along_axis,
    pivot_values,
    union_by_name,
    with_zero_period,
)
from touchline.operators.sizing import broadcast_if_small
from touchline.rules import (
    GAMEWEEK_COLUMNS,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    SQUAD_KEY,
)

HEAT_MAP_METRICS = (
    "gw_points",
    "points_on_bench",
    "attempted_transfers",
    "successful_transfers",
)
# The gameweek that was cancelled this season.
CANCELLED_GAMEWEEKS = (7,)


def heat_maps(
    summary: DataFrame, metrics: Sequence[str] = HEAT_MAP_METRICS
) -> DataFrame:
    """Pivot to one row per manager and ``metric`` and one column per gameweek; null where the manager has no score."""
    pivoted = pivot_values(
        summary.withColumn("values", array(*metrics)),
        [*MANAGER_KEY, "manager"],
        "event",
        "values",
        GAMEWEEK_COLUMNS,
    )
    per_metric = pivoted.select(
        "*", posexplode(lit(list(metrics))).alias("place", "metric")
    )
    gameweek_values = [
        get(label, "place").alias(label) for label in GAMEWEEK_COLUMNS.values()
    ]
    return per_metric.select(*MANAGER_KEY, "metric", "manager", *gameweek_values)


def build_line_series(summary: DataFrame, *columns: str) -> DataFrame:
    """Build one series per manager with the given columns by gameweek."""
    return summary.select(*SQUAD_KEY, "manager", *columns)


def build_metric_series(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one series per manager and ``column_name``. Per-gameweek ranks are flagged for an ``inverted`` axis."""
    if not columns or not set(columns) <= set(SUMMARY_COLUMNS):
        unknown = ", ".join(sorted(set(columns) - set(SUMMARY_COLUMNS))) or "nothing"
        raise ValueError(
            f"Cannot chart {unknown}; choose from {', '.join(SUMMARY_COLUMNS)}."
        )
    values = [col(name).cast("double") for name in dict.fromkeys(columns)]
    series = summary.select(*SQUAD_KEY, "manager", *values).unpivot(
        [*SQUAD_KEY, "manager"], None, "column_name", "value"
    )
    inverted = col("column_name").contains("_rank_").alias("inverted")
    return series.select("column_name", *SQUAD_KEY, "manager", "value", inverted)


def build_points_series(summary: DataFrame) -> DataFrame:
    """Return each manager's running total by gameweek, starting from 0 in gameweek 0."""
    series = with_zero_period(
        build_line_series(summary, "total_points"), [*MANAGER_KEY, "manager"]
    )
    return series.select(*SQUAD_KEY, "is_start", "manager", "total_points")


def build_rank_series(summary: DataFrame) -> DataFrame:
    """Return each manager's league position after every gameweek."""
    return build_line_series(summary, "total_points", "total_points_rank_by_gw")


def build_score_histograms(
    summary: DataFrame,
    excluded: Sequence[int] | None = CANCELLED_GAMEWEEKS,
    bins: int | None = None,
) -> DataFrame:
    """Build a histogram of each league's gameweek scores, omitting the ``excluded`` gameweeks.

    With ``excluded=None``, omit for each league the gameweeks in which none of its managers scored.
    """
    if excluded is None:
        played_weeks = (
            summary.where(col("gw_points") != 0).select(*LEAGUE_WEEK_KEY).distinct()
        )
        scores = join_summary(summary, played_weeks, LEAGUE_WEEK_KEY, "left_semi")
    else:
        scores = summary.where(~col("event").isin(list(excluded)))
    return histogram(scores, "gw_points", LEAGUE_KEY, bins)


def build_ownership_timeline(
    matches: DataFrame,
    picks: DataFrame,
    elements: DataFrame,
    entries: DataFrame,
    element_id: int,
) -> DataFrame:
    """Return one player's points per gameweek, with their owner and bench status in every league.

    Points are averaged over the matches of a double gameweek. ``manager`` is the string ``None``
    when no name is available.
    """
    is_player = col("element") == element_id
    player = elements.select(col("id").alias("element"), "web_name").where(is_player)
    weekly_points = (
        matches.join(player, "element")
        .groupBy("event", "web_name")
        .agg(avg("total_points").alias("points"))
    )
    leagues = entries.select(*LEAGUE_KEY).distinct()
    player_picks = picks.where(is_player)
    owned = player_picks.groupBy(*SQUAD_KEY).agg(
        bench_label(F.min("slot")).alias("bench_label")
    )
    owners = join_summary(owned, leagues, LEAGUE_KEY, "left_semi").join(
        members(entries), MANAGER_KEY, "left"
    )
    # Avoid skew: a single outer join would send all of a very large league's owners in a gameweek to one task.
    league_weeks = expand_along_axis(leagues, "event", seen_in=matches.where(is_player))
    unowned = league_weeks.join(
        player_picks.select(*LEAGUE_WEEK_KEY).distinct(), LEAGUE_WEEK_KEY, "left_anti"
    )
    return (
        union_by_name([owners, unowned])
        .join(broadcast_if_small(weekly_points), "event")
        .fillna({"manager": "None"})
        .select(
            *LEAGUE_WEEK_KEY, "entry", "web_name", "manager", "points", "bench_label"
        )
    )
