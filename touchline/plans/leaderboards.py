"""Standalone score rankings, and row-level output for the three stages of best-eleven selection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, floor, inline, row_number

from touchline.analytics import lineups
from touchline.analytics.basics import deduplicate_scores
from touchline.functions.numbers import truncate
from touchline.operators.ranking import Rank, with_group_columns
from touchline.plans.squads import lineup_inputs
from touchline.plans.views import scores_with_transfers
from touchline.rules import (
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    POSITION_QUOTAS,
    SQUAD_KEY,
    STARTERS,
    Quota,
)
from touchline.sources.tables import Tables


def scores_best_first(spark: SparkSession, source: str) -> DataFrame:
    """Sort all gameweek scores in descending order. The squad key breaks ties and avoids partition skew."""
    return deduplicate_scores(Tables(spark, source).manager_history).orderBy(
        desc_nulls_last("points"), *SQUAD_KEY
    )


def weekly_places(spark: SparkSession, source: str) -> DataFrame:
    """Rank each score within its league and gameweek as ``place``; ties get the average rank."""
    history_df = Tables(spark, source).manager_history
    scores_df = deduplicate_scores(history_df).drop("total_points")
    return with_group_columns(
        scores_df, LEAGUE_WEEK_KEY, [Rank("place", col("points"))], sized_by=history_df
    )


def whole_weekly_places(spark: SparkSession, source: str) -> DataFrame:
    """Return :func:`weekly_places` with ranks rounded down, so three managers tied for first all rank second."""
    return weekly_places(spark, source).withColumn("place", floor("place"))


def personal_week_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank each score within the manager's own season, breaking ties by earliest gameweek."""
    manager_window = Window.partitionBy(*MANAGER_KEY).orderBy(desc("points"), "event")
    scores_df = deduplicate_scores(Tables(spark, source).manager_history)
    return scores_df.withColumn("points_rank", row_number().over(manager_window))


def transfer_activity_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank gameweek transfer counts over each league's season, treating nulls as 0 and rounding ranks down."""
    count_columns = ["attempted_transfers", "successful_transfers"]
    ranks = [Rank(f"{name}_rank", truncate(name)) for name in count_columns]
    weekly_counts_df = scores_with_transfers(spark, source).select(
        *SQUAD_KEY, *count_columns
    )
    ranked_df = with_group_columns(
        weekly_counts_df,
        LEAGUE_KEY,
        ranks,
        sized_by=Tables(spark, source).manager_history,
    )
    return ranked_df.withColumns({rank.name: floor(rank.name) for rank in ranks})


def _select_lineup_rows(
    spark: SparkSession, source: str, quotas: lineups.Quotas, size: int
) -> DataFrame:
    candidates_df = lineups.squad_candidates(*lineup_inputs(Tables(spark, source)))
    lineup_df = lineups.choose_sides(candidates_df, quotas, size).select(
        *SQUAD_KEY, inline("chosen")
    )
    return lineup_df.withColumn("total_points", -col("shortfall")).drop("shortfall")


def lineup_core(spark: SparkSession, source: str) -> DataFrame:
    """Return each squad's top-scoring match records per position, up to the position's minimum quota."""
    quotas = {
        position: Quota(min_count, min_count)
        for position, (min_count, _) in POSITION_QUOTAS.items()
    }
    return _select_lineup_rows(spark, source, quotas, STARTERS)


def lineup_contenders(spark: SparkSession, source: str) -> DataFrame:
    """Return each squad's top-scoring match records per position, up to the position's maximum quota."""
    return _select_lineup_rows(
        spark,
        source,
        POSITION_QUOTAS,
        sum(max_count for _, max_count in POSITION_QUOTAS.values()),
    )


def lineup_places(spark: SparkSession, source: str) -> DataFrame:
    """Return each squad's best eleven: :func:`lineup_core` plus the top remaining :func:`lineup_contenders`."""
    return _select_lineup_rows(spark, source, POSITION_QUOTAS, STARTERS)
