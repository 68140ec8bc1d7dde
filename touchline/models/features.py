"""Point-in-time player features as of the start of each gameweek.

Features for gameweek ``event`` use only earlier gameweeks, which prevents target leakage. Feature
tables have one row per player and gameweek, regardless of the number of leagues in the input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, try_divide

from touchline.analytics.basics import deduplicate_transactions
from touchline.analytics.ownership import ownership_counts
from touchline.functions.numbers import or_zero
from touchline.operators.reshape import union_by_name
from touchline.rules import GAMEWEEKS, PLAYER_WEEK_KEY

FORM_FEATURES = [
    "season_points",
    "season_minutes",
    "recent_points",
    "last_points",
    "last_minutes",
    "novelty",
]
CROWD_FEATURES = ["owned_share", "started_share", "claimed_share"]
RECENT_GAMEWEEKS = 3


def compute_player_form(matches: DataFrame) -> DataFrame:
    """Compute ``FORM_FEATURES`` for every gameweek and every player with a match in the season.

    Averages are smoothed with one extra zero-valued match, which shrinks them toward 0 for players
    with few matches.
    """
    all_gameweeks = explode(sequence(lit(1), lit(GAMEWEEKS + 1))).alias("event")
    player_weeks = (
        union_by_name(
            [
                matches,
                matches.select("element").distinct().select("element", all_gameweeks),
            ]
        )
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            count("id").alias("played"),
            F.sum("total_points").alias("points"),
            F.sum("minutes").alias("minutes"),
        )
    )

    def trailing_sum(column: str, lookback: int | None = None) -> Column:
        start = Window.unboundedPreceding if lookback is None else -lookback
        return or_zero(
            F.sum(column).over(
                Window.partitionBy("element").orderBy("event").rangeBetween(start, -1)
            )
        )

    def average_per_match(column: str, lookback: int | None = None) -> Column:
        return trailing_sum(column, lookback) / (trailing_sum("played", lookback) + 1)

    return player_weeks.select(
        *PLAYER_WEEK_KEY,
        average_per_match("points").alias("season_points"),
        average_per_match("minutes").alias("season_minutes"),
        trailing_sum("points", RECENT_GAMEWEEKS).alias("recent_points"),
        average_per_match("points", 1).alias("last_points"),
        average_per_match("minutes", 1).alias("last_minutes"),
        (1 / (trailing_sum("played") + 1)).alias("novelty"),
    )


def count_weekly_claims(transactions: DataFrame) -> DataFrame:
    """Count claims per player and gameweek across all leagues."""
    claims = deduplicate_transactions(transactions, "element_in", "event")
    return claims.groupBy(col("element_in").alias("element"), "event").agg(
        count("*").alias("claims")
    )


def compute_crowd_features(picks: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute ``CROWD_FEATURES``: each player's share of the previous gameweek's picks, starts and claims."""
    counts = ownership_counts(picks).join(claims, PLAYER_WEEK_KEY, "full")

    def compute_share(column: str) -> Column:
        return or_zero(
            try_divide(column, F.sum(column).over(Window.partitionBy("event")))
        )

    shares = map(compute_share, ["managers_owning", "managers_starting", "claims"])
    return counts.select("element", col("event") + 1, *shares).toDF(
        *PLAYER_WEEK_KEY, *CROWD_FEATURES
    )


def with_player_features(
    df: DataFrame, matches: DataFrame, picks: DataFrame, claims: DataFrame
) -> DataFrame:
    """Join all player features to ``df`` on player and gameweek, filling missing values with 0."""
    with_form = df.join(compute_player_form(matches), PLAYER_WEEK_KEY, "left")
    with_crowd = with_form.join(
        compute_crowd_features(picks, claims), PLAYER_WEEK_KEY, "left"
    )
    return with_crowd.fillna(0, [*FORM_FEATURES, *CROWD_FEATURES])
