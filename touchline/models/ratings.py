"""Elo ratings that treat each gameweek as one game against the league's average opponent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    flatten,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline.analytics.standings import compute_weekly_all_play
from touchline.operators.joins import join_summary
from touchline.operators.sizing import dispatch_by_group_size
from touchline.rules import LEAGUE_KEY, MANAGER_KEY
from touchline.runtime import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 32
# Rating difference at which a win is ten times as likely as a loss.
ELO_SCALE = 400


def rate_managers(history: DataFrame) -> DataFrame:
    """Compute each manager's final ``rating``, ``peak_rating`` and number of ``rated_gameweeks``.

    A gameweek's result is the fraction of opponents beaten, with ties counting as half. A gameweek is
    rated only if the league has at least two scores, not all 0. Results are independent of ratings and
    are computed first; each update then depends on other managers only through the league's rating sum.
    """
    num_opponents = col("wins") + col("draws") + col("losses")
    result = struct(
        ((col("wins") + col("draws") / 2) / num_opponents).alias("share"),
        num_opponents.alias("rivals"),
    )
    rated_result = when(
        col("was_played") & (num_opponents > 0), struct("event", result)
    )
    managers = (
        compute_weekly_all_play(history)
        .groupBy(*MANAGER_KEY)
        .agg(map_from_entries(collect_list(rated_result)).alias("results"))
        .withColumns(
            {"rating": lit(INITIAL_RATING), "peak_rating": lit(INITIAL_RATING)}
        )
        .select(
            *LEAGUE_KEY,
            struct("entry", "results", "rating", "peak_rating").alias("manager"),
        )
    )
    return dispatch_by_group_size(
        managers, LEAGUE_KEY, _rate_small_leagues, _rate_large_leagues, sized_by=history
    ).select(
        *LEAGUE_KEY,
        "manager.entry",
        "manager.rating",
        "manager.peak_rating",
        size("manager.results").cast("bigint").alias("rated_gameweeks"),
    )


def _get_rating_contribution(manager: Column, event: Column) -> Column:
    """Return a manager's contribution to the league's rating sum for a gameweek, or 0 if they have no result."""
    return when(
        try_element_at(manager["results"], event).isNotNull(), manager["rating"]
    ).otherwise(0.0)


def _update_rating(manager: Column, event: Column, league_sum: Column) -> Column:
    result = try_element_at(manager["results"], event)
    rating = manager["rating"]
    mean_opponent_rating = (league_sum - rating) / result["rivals"]
    expected_score = 1 / (
        1 + F.pow(lit(10), (mean_opponent_rating - rating) / ELO_SCALE)
    )
    new_rating = coalesce(
        rating + K_FACTOR * (result["share"] - expected_score), rating
    )
    return struct(
        manager["entry"].alias("entry"),
        manager["results"].alias("results"),
        new_rating.alias("rating"),
        greatest(manager["peak_rating"], new_rating).alias("peak_rating"),
    )


def _rate_small_leagues(managers: DataFrame) -> DataFrame:
    """Compute ratings by collecting each league's managers into an array and folding over the gameweeks."""

    def apply_gameweek(league: Column, event: Column) -> Column:
        return aggregate(
            league,
            lit(0.0),
            lambda league_sum, manager: league_sum
            + _get_rating_contribution(manager, event),
            lambda league_sum: transform(
                league, lambda manager: _update_rating(manager, event, league_sum)
            ),
        )

    leagues = managers.groupBy(*LEAGUE_KEY).agg(
        collect_list("manager").alias("league"),
        sort_array(
            array_distinct(flatten(collect_set(map_keys("manager.results"))))
        ).alias("events"),
    )
    return leagues.select(
        *LEAGUE_KEY,
        explode(aggregate("events", "league", apply_gameweek)).alias("manager"),
    )


def _rate_large_leagues(managers: DataFrame) -> DataFrame:
    """Compute ratings for leagues too large for one task by aggregating rating sums one gameweek at a time.

    Each manager's rating can be recomputed from their own row and the sums so far. Each iteration therefore
    writes only a small table of per-league sums, and the manager rows are never shuffled.
    """
    managers = materialize(managers)
    events = sorted(
        row[0]
        for row in managers.select(explode(map_keys("manager.results")))
        .distinct()
        .collect()
    )
    empty_sums = array().cast("array<struct<event: int, total: double>>")
    updated_manager = aggregate(
        "sums",
        "manager",
        lambda acc, week: _update_rating(acc, week["event"], week["total"]),
    )
    current = managers.withColumn("sums", empty_sums)
    for event in map(lit, events):
        week_sum = struct(
            event.alias("event"),
            F.sum(_get_rating_contribution(col("manager"), event)).alias("total"),
        )
        league_sums = current.groupBy(*LEAGUE_KEY).agg(
            array_append(first("sums"), week_sum).alias("sums")
        )
        current = join_summary(managers, league_sums, LEAGUE_KEY, "inner").withColumn(
            "manager", updated_manager
        )
    return current.drop("sums")
