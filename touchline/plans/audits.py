"""Data quality reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import audits
from touchline.analytics.players import with_positions
from touchline.sources.output import Output
from touchline.sources.tables import Tables


def manager_score_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return reported scores that differ from the starters' match points or from the running total."""
    tables = Tables(spark, source)
    return audits.reconcile_scores(
        tables.manager_history, tables.manager_picks, tables.player_history
    )


def player_points_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each player's reported season total with the sum of their match points."""
    tables = Tables(spark, source)
    return audits.reconcile_players(tables.elements, tables.player_history)


def zero_gameweeks(spark: SparkSession, source: str) -> DataFrame:
    """Return the gameweeks in which no manager in a league scored, flagging those that were cancelled."""
    tables = Tables(spark, source)
    return audits.find_scoreless_gameweeks(
        tables.manager_history, tables.player_history
    )


def squad_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the invalid squads, and write all picks partitioned into ``status=quarantine`` and ``status=clean``."""
    tables = Tables(spark, source)
    writer = Output(spark, target)
    players_df = with_positions(tables.elements, tables.element_types)
    invalid_df = writer.table(
        "audits/faulty_squads", audits.faulty_squads(tables.manager_picks, players_df)
    )
    writer.table(
        "audits/picks",
        audits.flag_quarantined_picks(tables.manager_picks, invalid_df),
        partition_by=["status"],
    )
    return invalid_df


def orphan_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return the orphan player and manager keys that the analysis would drop or leave unnamed."""
    tables = Tables(spark, source)
    referencing_tables = {
        name: tables.read(name) for name in audits.FOREIGN_KEY_COLUMNS
    }
    return audits.find_orphan_keys(
        referencing_tables, tables.elements, tables.league_entries
    )


def squad_replay_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return differences between recorded picks and the squads rebuilt from the draft and accepted transfers."""
    tables = Tables(spark, source)
    return audits.reconcile_squads(
        tables.draft_choices, tables.league_transactions, tables.manager_picks
    )
