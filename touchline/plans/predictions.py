"""Ratings, forecasts, clusters and recommendations from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.models import (
    forecasts,
    ratings,
    recommendations,
    styles,
    title_race,
    waivers,
)
from touchline.sources.tables import Tables


def manager_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate managers by comparing their results against league rivals with the results their ratings predict."""
    return ratings.rate_managers(Tables(spark, source).manager_history)


def title_odds(spark: SparkSession, source: str) -> DataFrame:
    """Project the remaining season to estimate each manager's probability of finishing first and last in the league."""
    return title_race.project_season(Tables(spark, source).manager_history)


def manager_style_clusters(
    spark: SparkSession, source: str, clusters: int = styles.NUM_STYLES
) -> DataFrame:
    """Cluster managers into playing styles using scoring and transfer features."""
    tables = Tables(spark, source)
    features = styles.compute_manager_habits(
        tables.manager_history, tables.league_transactions
    )
    return styles.cluster_styles(features, clusters)


def waiver_outcome_model(spark: SparkSession, source: str) -> DataFrame:
    """Train a model on past waivers and predict the success probability of the last four gameweeks' claims."""
    return waivers.score_claims(Tables(spark, source).league_transactions)


def player_points_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast player points for each match of the last four gameweeks from prior form, picks and claims."""
    tables = Tables(spark, source)
    return forecasts.forecast_matches(
        tables.player_history, tables.manager_picks, tables.league_transactions
    )


def gameweek_score_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each manager's next gameweek score from their lineup, past results and the fixture list, if any."""
    tables = Tables(spark, source)
    fixtures = tables.fixture_list if tables.path("fixture_list").exists() else None
    return forecasts.forecast_scores(
        tables.manager_history, tables.manager_picks, tables.player_history, fixtures
    )


def free_agent_recommendations(
    spark: SparkSession, source: str, gameweek: int | None = None
) -> DataFrame:
    """Recommend five free agents to each manager, using only data available before ``gameweek``.

    ``gameweek`` defaults to the latest one with picks, so recommendations can be backtested against
    managers' actual choices. Pass the next gameweek for live recommendations.
    """
    tables = Tables(spark, source)
    if gameweek is None:
        gameweek = tables.manager_picks.agg(F.max("event")).first()[0] or 0
    return recommendations.recommend(
        tables.manager_picks,
        tables.league_transactions,
        tables.player_history,
        tables.elements,
        gameweek,
    )
