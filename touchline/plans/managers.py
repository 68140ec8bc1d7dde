"""Manager reports: the ranked summary, league standings and game-wide comparisons."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import managers, popularity, standings
from touchline.plans.layout import write_processed
from touchline.sources.output import Output
from touchline.sources.tables import Tables


def build_summary_inputs(tables: Tables) -> managers.SummaryInputs:
    return managers.SummaryInputs(
        history=tables.manager_history,
        picks=tables.manager_picks,
        transactions=tables.league_transactions,
        matches=tables.player_history,
        entries=tables.league_entries,
    )


def manager_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    whole_values: bool = True,
) -> DataFrame:
    """Write seven metrics per manager and gameweek, each ranked within the gameweek and the season.

    Set ``whole_values=False`` to compute season ranks without truncating fractional bench ratios.
    """
    summary = managers.summarize_managers(
        build_summary_inputs(Tables(spark, source)), whole_values
    )
    return write_processed(Output(spark, target), "manager_summary", summary)


def manager_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the manager summary and seven statistics per measure, grouped by manager, by gameweek and by both."""
    writer = Output(spark, target)
    summary = manager_summary(spark, source, str(writer.folder))
    return write_processed(
        writer, "manager_statistics", managers.describe_managers(summary)
    )


def league_standings(spark: SparkSession, source: str) -> DataFrame:
    """Return each league's current standings, with the gap to the leader, gameweek wins and recent form."""
    tables = Tables(spark, source)
    return standings.build_league_tables(tables.manager_history, tables.league_entries)


def all_play_record(spark: SparkSession, source: str) -> DataFrame:
    """Return each manager's wins, draws and losses as if they had played every league rival in every gameweek."""
    return standings.compute_all_play_records(Tables(spark, source).manager_history)


def game_wide_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank every gameweek score across all leagues, using the average rank for ties."""
    return standings.rank_scores_globally(Tables(spark, source).manager_history)


def approx_score_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate game-wide score percentiles for each gameweek and the season."""
    return popularity.estimate_percentiles(Tables(spark, source).manager_history)
