"""Squad scoring aggregates, split by starters and bench."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from touchline.analytics.basics import deduplicate_picks, members, sum_weekly_points
from touchline.functions.game import is_starter
from touchline.functions.numbers import or_zero, sum_or_zero
from touchline.operators.ranking import Rank, with_group_columns
from touchline.operators.reshape import union_by_name
from touchline.operators.sizing import broadcast_if_small, tasks_for
from touchline.operators.statistics import sum_subsets
from touchline.rules import (
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    PLAYER_WEEK_KEY,
    SQUAD_KEY,
)
from touchline.sources.schemas import MATCH_STAT_COLUMNS


def sum_bench_points(picks: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``points_on_bench`` for every squad in which a benched player had a match."""
    bench_picks = deduplicate_picks(picks.where(~is_starter())).join(
        sum_weekly_points(matches), PLAYER_WEEK_KEY
    )
    return bench_picks.groupBy(*SQUAD_KEY).agg(F.sum("points").alias("points_on_bench"))


def sum_starter_points(picks: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum each squad's starter points as ``lineup_points``; 0 if no starter had a match."""
    scored_picks = deduplicate_picks(picks).join(
        sum_weekly_points(matches), PLAYER_WEEK_KEY, "left"
    )
    starter_points = when(is_starter(), col("points"))
    return scored_picks.groupBy(*SQUAD_KEY).agg(
        sum_or_zero(starter_points).alias("lineup_points")
    )


def rank_benches(picks: DataFrame, matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Return listed managers' bench points, ranked among all benches in the same league and gameweek."""
    ranked = with_group_columns(
        sum_bench_points(picks, matches),
        LEAGUE_WEEK_KEY,
        [Rank("bench_rank", col("points_on_bench"))],
        sized_by=picks.where(~is_starter()),
    )
    return ranked.join(members(entries), MANAGER_KEY).select(
        *SQUAD_KEY, "manager", "points_on_bench", "bench_rank"
    )


def total_squads(
    picks: DataFrame,
    matches: DataFrame,
    measures: Sequence[str] = tuple(MATCH_STAT_COLUMNS),
    tasks: int | None = None,
) -> DataFrame:
    """Sum match stats for starters (``played``), bench (``subs``) and ``all``, by manager, gameweek and both.

    ``all`` by gameweek is game-wide: it counts every match row once, regardless of ownership, and has no league.

    Picks are range-partitioned by manager, so manager totals need no further shuffle. Most leagues
    fall within one partition, which leaves little to merge by gameweek. Unless ``tasks`` is given,
    the picks are counted to choose the number of partitions.
    """
    sums = [sum_or_zero(name).alias(name) for name in measures]
    weekly_stats = broadcast_if_small(matches.groupBy(*PLAYER_WEEK_KEY).agg(*sums))
    subtotals = (
        picks.select(*SQUAD_KEY, "slot", "element")
        .repartitionByRange(tasks or tasks_for(picks), *MANAGER_KEY)
        .distinct()
        .join(weekly_stats, PLAYER_WEEK_KEY)
        .groupBy(
            *SQUAD_KEY, when(is_starter(), "played").otherwise("subs").alias("scope")
        )
        .agg(*sums)
    )
    scopes = subtotals.withColumn("scope", explode(array("scope", lit("all"))))
    group_keys = ["scope", *LEAGUE_KEY]
    per_manager = sum_subsets(
        scopes,
        ["entry", "event"],
        measures,
        group_keys,
        subsets=[["entry"], ["entry", "event"]],
    )
    per_league = sum_subsets(subtotals, ["event"], measures, group_keys)
    game_wide = matches.groupBy("event").agg(
        lit("all").alias("scope"), lit("event").alias("level"), *sums
    )
    # Spark keeps no-op aliases in a union's first child. Placed after it, the other two plans match and reuse one shuffle.
    return union_by_name([game_wide, per_manager, per_league]).select(
        "scope", "level", *SQUAD_KEY, *measures
    )


def compute_substitution_gains(
    substitutions: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each manager's gain from automatic substitutions: incoming minus outgoing players' points."""
    weekly_points = sum_weekly_points(matches)
    gain = or_zero("points_in") - or_zero("points_out")
    return (
        substitutions.join(
            weekly_points.toDF("element_in", "event", "points_in"),
            ["element_in", "event"],
            "left",
        )
        .join(
            weekly_points.toDF("element_out", "event", "points_out"),
            ["element_out", "event"],
            "left",
        )
        .groupBy(*MANAGER_KEY)
        .agg(
            count("*").alias("substitutions"),
            count_distinct("event").alias("gameweeks"),
            F.sum(gain).alias("points_gained"),
            F.max(gain).alias("best_gain"),
        )
    )
