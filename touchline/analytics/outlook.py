"""Upcoming blank and double gameweeks for each manager's current squad."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    explode,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from touchline.functions.numbers import sum_or_zero
from touchline.operators.reshape import get_max_literal
from touchline.operators.sizing import broadcast_if_small
from touchline.rules import GAMEWEEKS, MANAGER_KEY, POSITION_QUOTAS, SQUAD_KEY, STARTERS


def build_fixture_outlook(
    picks: DataFrame, players: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Count each squad's matches per gameweek after the latest picks, and check whether it can field a valid lineup.

    Each manager's squad comes from their own latest gameweek. ``players`` must have ``id``, ``team`` and ``position``.
    """
    weekly_squads = picks.groupBy(*SQUAD_KEY).agg(collect_set("element").alias("held"))
    latest_squads = weekly_squads.groupBy(*MANAGER_KEY).agg(
        max_by("held", "event").alias("held")
    )
    latest_gameweek = get_max_literal(picks, "event")
    upcoming_gameweeks = when(
        latest_gameweek < GAMEWEEKS, sequence(latest_gameweek + 1, lit(GAMEWEEKS))
    )
    team_fixtures = fixtures.select(
        "event", explode(array_distinct(array("team_h", "team_a"))).alias("team")
    )
    match_counts = team_fixtures.groupBy("team", "event").agg(
        count("*").alias("matches")
    )
    player_lookup = players.select(col("id").alias("element"), "team", "position")

    matches = col("matches")
    quotas = POSITION_QUOTAS.items()
    available = {
        position: count_if((matches > 0) & (col("position") == position))
        for position in POSITION_QUOTAS
    }
    meets_minimums = reduce(
        and_, [available[position] >= quota.minimum for position, quota in quotas]
    )
    eligible_count = reduce(
        add,
        [least(available[position], lit(quota.maximum)) for position, quota in quotas],
    )
    return (
        latest_squads.select(*MANAGER_KEY, explode("held").alias("element"))
        .join(broadcast_if_small(player_lookup), "element", "left")
        .withColumn("event", explode(upcoming_gameweeks))
        .join(broadcast_if_small(match_counts), ["team", "event"], "left")
        .groupBy(*SQUAD_KEY)
        .agg(
            sum_or_zero(matches).alias("matches"),
            count_if(matches.isNull()).alias("blank_players"),
            count_if(matches >= 2).alias("double_players"),
            (meets_minimums & (eligible_count >= STARTERS)).alias("can_field_side"),
        )
    )
