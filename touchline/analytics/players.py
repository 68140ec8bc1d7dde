"""Players enriched with team and position. These tables are game-wide and do not grow with the number of leagues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.analytics.basics import join_lookup
from touchline.operators.statistics import sum_subsets
from touchline.sources.schemas import SEASON_STAT_COLUMNS


def with_positions(elements: DataFrame, element_types: DataFrame) -> DataFrame:
    return join_lookup(
        elements, "element_type", element_types, position="singular_name_short"
    )


def annotate_players(
    elements: DataFrame, teams: DataFrame, element_types: DataFrame
) -> DataFrame:
    """Add ``team_short_name``, ``team_name`` and ``position`` to every player; null where unknown."""
    with_teams = join_lookup(
        elements, "team", teams, team_short_name="short_name", team_name="name"
    )
    return with_positions(with_teams, element_types)


def aggregate_player_stats(
    players: DataFrame, measures: Sequence[str] = tuple(SEASON_STAT_COLUMNS)
) -> DataFrame:
    """Sum the season stats of annotated players by position, by team and by both."""
    return sum_subsets(players, ["position", "team_name"], measures)


def select_positions(players: DataFrame) -> DataFrame:
    return players.select(col("id").alias("element"), "position")
