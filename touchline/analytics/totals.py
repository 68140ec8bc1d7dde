"""Totals of arbitrary numeric and boolean columns in the player and match tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, struct, when
from pyspark.sql.types import BooleanType, NumericType

from touchline.analytics.players import annotate_players, aggregate_player_stats
from touchline.analytics.squads import total_squads
from touchline.functions.text import column, deduplicate_column_names
from touchline.operators.reshape import union_by_name
from touchline.rules import PLAYER_WEEK_KEY

_MEASURE_STATS_TYPE = "map<string, struct<group_count: bigint, total_sum: double, total_min: double, total_max: double>>"


class Totals(NamedTuple):
    """An aggregated table and its measure-to-column mapping. Names that collide with a key get an underscore suffix."""

    table: DataFrame
    columns: dict[str, str]


def get_measure_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (NumericType, BooleanType))
    ]


def _alias_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Alias measures to avoid name collisions, and cast them to double because sums of ids overflow 64 bits.

    Also appends a ``summed_rows`` measure that counts the aggregated rows.
    """
    aliases = [*(f"_measure_{index}" for index in range(len(measures))), "summed_rows"]
    values = [column(measure).cast("double") for measure in measures]
    return df.select(*keys, *values, lit(1)).toDF(*keys, *aliases), aliases


def _restore_measure_names(
    totals: DataFrame, aliases: Sequence[str], measures: Sequence[str]
) -> Totals:
    names = deduplicate_column_names(measures, taken=[*totals.columns, "league_id"])
    return Totals(
        totals.withColumnsRenamed(dict(zip(aliases, names))), dict(zip(measures, names))
    )


def player_measures(
    teams: DataFrame, positions: DataFrame, elements: DataFrame, measures: Sequence[str]
) -> Totals:
    """Sum player measures by position, by team and by both."""
    player_stats, aliases = _alias_measures(
        elements, ["team", "element_type"], measures
    )
    totals = aggregate_player_stats(
        annotate_players(player_stats, teams, positions), aliases
    )
    return _restore_measure_names(
        totals.withColumn("scope", lit("players")), aliases, measures
    )


def squad_measures(
    picks: DataFrame, matches: DataFrame, measures: Sequence[str]
) -> Totals:
    """Sum match measures for starters, benches and whole squads. ``event`` is summed only when not a grouping key."""
    match_stats, aliases = _alias_measures(matches, PLAYER_WEEK_KEY, measures)
    table, columns = _restore_measure_names(
        total_squads(picks, match_stats, aliases), aliases, measures
    )
    if "event" in columns:
        table = table.withColumn(
            columns["event"], when(col("level") == "entry", col(columns["event"]))
        )
    return Totals(table, columns)


def summarize_totals(*totals: Totals) -> DataFrame:
    """Return the count, sum, min and max of the group totals per scope, level, league and measure.

    The tables must have distinct scopes. Measures are aggregated in wide format and then exploded into rows.
    """

    def build_stats(name: str) -> Column:
        return struct(
            *[agg_func(column(name)) for agg_func in (count, F.sum, F.min, F.max)]
        )

    def summarize(table: DataFrame, columns: dict[str, str]) -> DataFrame:
        league = (
            col("league_id")
            if "league_id" in table.columns
            else lit(None).cast("bigint")
        )
        stats_map = create_map(
            *[
                expr
                for measure, name in columns.items()
                for expr in (lit(measure), build_stats(name))
            ]
        )
        groups = table.groupBy("scope", "level", league.alias("league_id")).agg(
            stats_map.cast(_MEASURE_STATS_TYPE).alias("all")
        )
        return groups.select(
            "scope", "level", "league_id", explode("all").alias("measure", "extent")
        )

    summaries = union_by_name(summarize(*scope_totals) for scope_totals in totals)
    return summaries.select("scope", "level", "league_id", "measure", "extent.*").where(
        col("group_count") > 0
    )
