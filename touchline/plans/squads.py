"""Squad reports: bench points, optimal lineups and player ownership."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import lineups, outlook, ownership, squads
from touchline.analytics.players import annotate_players, with_positions
from touchline.ingest.extracts import AUTO_SUBS
from touchline.plans.layout import write_processed
from touchline.sources.documents import OWNERSHIP, current_documents
from touchline.sources.landing import read_landed_files
from touchline.sources.output import Output
from touchline.sources.tables import Tables

_OWNERSHIP_COLUMNS = [
    "history_id",
    "league_id",
    "entry",
    "slot",
    "element",
    "event",
    "total_points",
    "started",
]
_PLAYER_COLUMNS = ["web_name", "team_short_name", "position", "current_points"]


def lineup_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the picks, the match history and the players with their positions."""
    return (
        tables.manager_picks,
        tables.player_history,
        with_positions(tables.elements, tables.element_types),
    )


def bench_points(spark: SparkSession, source: str) -> DataFrame:
    """Return each manager's bench points per gameweek, ranked within the league."""
    tables = Tables(spark, source)
    return squads.rank_benches(
        tables.manager_picks, tables.player_history, tables.league_entries
    )


def squad_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write match statistics for starters, benches and full squads, aggregated by manager, by gameweek and by both."""
    tables = Tables(spark, source)
    totals = squads.total_squads(tables.manager_picks, tables.player_history)
    return write_processed(Output(spark, target), "squad_totals", totals)


def auto_sub_gains(spark: SparkSession, source: str) -> DataFrame:
    """Return the points each manager gained from automatic substitutions, read directly from landed documents."""
    documents = current_documents(
        read_landed_files(spark, source, [AUTO_SUBS.kind]), AUTO_SUBS.kind
    )
    return squads.compute_substitution_gains(
        AUTO_SUBS.rows(documents), Tables(spark, source).player_history
    )


def squad_fixture_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Return each current squad's fixtures per upcoming gameweek, and whether it can still field a valid lineup."""
    tables = Tables(spark, source)
    players = with_positions(tables.elements, tables.element_types)
    return outlook.build_fixture_outlook(
        tables.manager_picks, players, tables.fixture_list
    )


def best_lineup(spark: SparkSession, source: str) -> DataFrame:
    """The highest-scoring legal eleven that each manager could have fielded in each gameweek."""
    return lineups.best_sides(*lineup_inputs(Tables(spark, source)))


def best_free_agent_lineup(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest-scoring valid lineup of free agents for each league and gameweek."""
    return lineups.best_unowned_sides(*lineup_inputs(Tables(spark, source)))


def lineup_efficiency(spark: SparkSession, source: str) -> DataFrame:
    """Rank managers by the points gap between their actual and optimal lineups."""
    return lineups.rate_selections(*lineup_inputs(Tables(spark, source)))


def position_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank each squad's players within their position by gameweek points."""
    return lineups.rank_within_positions(*lineup_inputs(Tables(spark, source)))


def ownership_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's match history with their owners and whether each owner started them."""
    tables = Tables(spark, source)
    players = annotate_players(tables.elements, tables.teams, tables.element_types)
    owners = ownership.match_owners(
        tables.player_history, tables.manager_picks, players
    )
    return owners.select(*_OWNERSHIP_COLUMNS, *_PLAYER_COLUMNS)


def annotated_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each player's match history with their owners and whether they were in each owner's optimal lineup.

    The written table also includes all other match columns.
    """
    tables = Tables(spark, source)
    matches = Tables(spark, source, inspect=True).player_history
    players = annotate_players(tables.elements, tables.teams, tables.element_types)
    annotated = ownership.annotate_matches(
        matches, tables.manager_picks, players, tables.league_entries
    )
    written = write_processed(Output(spark, target), "annotated_history", annotated)
    return written.select(*_OWNERSHIP_COLUMNS, "manager", *_PLAYER_COLUMNS, "ideal")


def current_owners(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's owner in each league for the latest gameweek."""
    tables = Tables(spark, source)
    return ownership.latest_owners(
        tables.player_history,
        tables.manager_picks,
        tables.elements,
        tables.league_entries,
    )


def ownership_spells(spark: SparkSession, source: str) -> DataFrame:
    """Return each continuous period in which a manager owned a player, with the points earned during it."""
    tables = Tables(spark, source)
    return ownership.holding_spells(tables.manager_picks, tables.player_history)


def points_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Break down each manager's points by how the players were acquired."""
    tables = Tables(spark, source)
    return ownership.split_points_by_origin(
        tables.manager_picks,
        tables.player_history,
        tables.league_transactions,
        tables.draft_choices,
    )


def ownership_snapshot_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a change log of signings, releases and moves by diffing each league's consecutive ownership snapshots."""
    changes = ownership.snapshot_changes(read_landed_files(spark, source, [OWNERSHIP]))
    return Output(spark, target).table("squads/ownership_changes", changes)
