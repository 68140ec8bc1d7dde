"""League standings from a stream of gameweek scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, size, struct

from touchline.operators.ranking import Rank, with_group_columns
from touchline.rules import LEAGUE_KEY, MANAGER_KEY


def manager_progress(scores: DataFrame) -> DataFrame:
    """Stream the latest points total and best gameweek, keyed by manager.

    Every aggregate is idempotent and order-independent, so duplicate and late rows need no extra state.
    """
    return scores.groupBy(*MANAGER_KEY).agg(
        F.max("event").alias("last_event"),
        max_by("total_points", "event").alias("total_points"),
        size(collect_set("event")).cast("bigint").alias("gameweeks"),
        F.max("points").alias("best_points"),
        max_by("event", struct("points", -col("event"))).alias("best_event"),
    )


def with_league_rank(progress: DataFrame) -> DataFrame:
    """Add league ranks to the persisted progress table.

    One score can change every rank in a league, so ranks are not kept in streaming state.
    """
    return with_group_columns(
        progress, LEAGUE_KEY, [Rank("league_rank", col("total_points"))]
    )
