"""Reports on waiver claims and free-agent transfers."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import transfers
from touchline.plans.layout import write_processed
from touchline.sources.output import Output
from touchline.sources.tables import Tables


def transfer_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write transactions enriched with the manager, incoming player and outgoing player names."""
    tables = Tables(spark, source)
    enriched = transfers.enrich_transfers(
        tables.league_transactions, tables.league_entries, tables.elements
    )
    return write_processed(Output(spark, target), "transfer_log", enriched)


def transfer_success(
    spark: SparkSession, source: str, target: str | None = None, keep_zero: bool = False
) -> DataFrame:
    """Write each league's attempted and successful transfer counts by gameweek, by manager and by both."""
    tables = Tables(spark, source)
    rates = transfers.compute_success_rates(
        tables.league_transactions, tables.league_entries, keep_zero
    )
    return write_processed(Output(spark, target), "transfer_success", rates)


def waiver_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write waiver outcomes by league, manager and gameweek, zero-filled where there were no claims."""
    tables = Tables(spark, source)
    summary = transfers.summarize_waivers(
        tables.league_transactions, tables.league_entries
    )
    return write_processed(Output(spark, target), "waiver_summary", summary)


def contested_waivers(spark: SparkSession, source: str) -> DataFrame:
    """Return players claimed by multiple managers in a league and gameweek, with the winner and points scored."""
    tables = Tables(spark, source)
    return transfers.find_contested_claims(
        tables.league_transactions, tables.player_history
    )


def transfer_regret(
    spark: SparkSession, source: str, gameweeks: int = transfers.REGRET_GAMEWEEKS
) -> DataFrame:
    """Compare the outgoing and incoming players' subsequent points for each accepted transfer."""
    tables = Tables(spark, source)
    return transfers.compute_transfer_regret(
        tables.league_transactions, tables.player_history, gameweeks
    )
