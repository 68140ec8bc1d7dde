"""League standings, all-play records and global score rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    floor,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
)

from touchline.analytics.basics import deduplicate_scores, members
from touchline.functions.arrays import array_sum
from touchline.operators.ranking import (
    Rank,
    Total,
    with_group_columns,
    with_overall_ranks,
)
from touchline.rules import LEAGUE_KEY, MANAGER_KEY, SQUAD_KEY

FORM_GAMEWEEKS = 5


def build_league_tables(history: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each listed manager's latest total, rank, gap to the leader, gameweek wins and recent form."""
    scores = deduplicate_scores(history).join(members(entries), MANAGER_KEY)
    with_top_score = with_group_columns(
        scores, LEAGUE_KEY, [Total("top", F.max("points"), per=("event",))], history
    )
    points = col("points")
    newest_first = sort_array(collect_list(struct("event", "points")), asc=False)
    managers = with_top_score.groupBy(*MANAGER_KEY, "manager").agg(
        F.max("event").alias("last_event"),
        max_by("total_points", "event").alias("total_points"),
        count_if((points > 0) & (points == col("top"))).alias("gameweek_wins"),
        F.slice(newest_first["points"], 1, FORM_GAMEWEEKS).alias("recent"),
    )
    column_specs = [
        Rank("league_rank", col("total_points")),
        Total("leader", F.max("total_points")),
    ]
    return with_group_columns(
        managers, LEAGUE_KEY, column_specs, sized_by=entries
    ).select(
        *MANAGER_KEY,
        "manager",
        "last_event",
        "total_points",
        "league_rank",
        (col("leader") - col("total_points")).alias("behind_leader"),
        "gameweek_wins",
        (array_sum("recent") / size("recent")).alias("form"),
    )


def compute_weekly_all_play(history: DataFrame) -> DataFrame:
    """Count each score's ``wins``, ``draws`` and ``losses`` against the rest of the league that gameweek.

    The counts are derived from the score's rank, which avoids a self-join. ``was_played`` is
    false for a gameweek in which the whole league scored 0.
    """
    column_specs = [
        Rank("place", col("points"), per=("event",)),
        Total("field", count("*"), per=("event",)),
        Total("was_played", bool_or(col("points") != 0), per=("event",)),
        Total("level", count("*"), per=("event", "points")),
    ]
    draws = col("level") - 1
    losses = (col("place") - 1 - draws / 2).cast("bigint")
    wins = col("field") - 1 - draws - losses
    return with_group_columns(
        deduplicate_scores(history), LEAGUE_KEY, column_specs, sized_by=history
    ).select(
        *SQUAD_KEY,
        "was_played",
        wins.alias("wins"),
        draws.alias("draws"),
        losses.alias("losses"),
    )


def compute_all_play_records(history: DataFrame) -> DataFrame:
    """Compute each manager's record as if they had faced every league opponent in every played gameweek."""
    wins = col("wins")
    draws = col("draws")
    losses = col("losses")
    totals = [F.sum(name).alias(name) for name in ("wins", "draws", "losses")]
    return (
        compute_weekly_all_play(history)
        .where("was_played")
        .groupBy(*MANAGER_KEY)
        .agg(count("*").alias("gameweeks"), *totals)
        .withColumn("win_share", try_divide(wins + draws / 2, wins + draws + losses))
    )


def rank_scores_globally(history: DataFrame) -> DataFrame:
    """Rank every gameweek score across all leagues, both over the season and within its gameweek."""
    ranks = [
        Rank("overall_rank", col("points")),
        Rank("gameweek_rank", col("points"), per=("event",)),
    ]
    return with_overall_ranks(deduplicate_scores(history), ranks).select(
        *SQUAD_KEY,
        "points",
        "overall_rank",
        floor("overall_rank").alias("overall_rank_int"),
        "gameweek_rank",
    )
