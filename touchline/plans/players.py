"""Player reports across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import ownership, players, popularity
from touchline.plans.layout import write_processed
from touchline.sources.output import Output
from touchline.sources.tables import Tables


def annotated_players(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all players enriched with team names and position, preserving all input columns."""
    tables = Tables(spark, source)
    elements = Tables(spark, source, inspect=True).elements
    annotated = players.annotate_players(elements, tables.teams, tables.element_types)
    return write_processed(Output(spark, target), "annotated_players", annotated)


def player_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write player season statistics summed by position, by team and by both."""
    tables = Tables(spark, source)
    annotated = players.annotate_players(
        tables.elements, tables.teams, tables.element_types
    )
    return write_processed(
        Output(spark, target),
        "player_totals",
        players.aggregate_player_stats(annotated),
    )


def player_ownership_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's ownership rate, owner count and start count per gameweek."""
    tables = Tables(spark, source)
    return ownership.ownership_rates(tables.manager_picks, tables.elements)


def approx_player_owners(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many distinct managers and leagues have owned each player, per gameweek and for the season."""
    return popularity.estimate_owners(Tables(spark, source).manager_picks)


def frequent_player_pairs(
    spark: SparkSession, source: str, min_share: float = popularity.MIN_PAIR_SHARE
) -> DataFrame:
    """Return the player pairs that co-occur in at least ``min_share`` of squads."""
    return popularity.find_frequent_pairs(
        Tables(spark, source).manager_picks, min_share
    )


def player_demand_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score demand for each player from the graph of accepted transfers."""
    return popularity.rank_demand(Tables(spark, source).league_transactions)
