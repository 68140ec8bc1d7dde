"""The chart job, plus standalone entry points that build each chart table from only the raw columns it needs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.analytics import charts
from touchline.analytics.basics import deduplicate_scores, members
from touchline.analytics.charts import CANCELLED_GAMEWEEKS
from touchline.analytics.managers import SUMMARY_COLUMNS, measure_gameweeks
from touchline.operators.ranking import Rank, with_group_columns
from touchline.plans.layout import TABLE_LAYOUTS, control_totals, write_processed
from touchline.plans.managers import manager_summary, build_summary_inputs
from touchline.rules import LEAGUE_WEEK_KEY, MANAGER_KEY
from touchline.runtime import run_concurrently
from touchline.sources.filesystem import StoragePath
from touchline.sources.output import Output
from touchline.sources.tables import Tables

DEFAULT_TIMELINE_PLAYER = 30


def _materialize_summary(source: str, writer: Output) -> DataFrame:
    summary_path = (
        StoragePath(writer.spark, str(source)) / TABLE_LAYOUTS["manager_summary"].folder
    )
    if not summary_path.exists():
        return manager_summary(writer.spark, source, str(writer.folder))
    if not (summary_path / "_SUCCESS").exists():
        raise FileNotFoundError(
            f"The manager summary in {summary_path} was never finished; run the analysis again."
        )
    return writer.spark.read.parquet(str(summary_path))


def summary_line_charts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    columns: Sequence[str] = SUMMARY_COLUMNS,
    export_csv: bool = False,
) -> DataFrame:
    """Write line chart data for each of the manager summary's ``columns``, with one series per manager.

    ``source`` is either the analysis job's output or raw tables, in which case the summary is written first.
    """
    writer = Output(spark, target, export_csv)
    series_df = charts.build_metric_series(
        _materialize_summary(source, writer), columns
    )
    return writer.table("lines/summary", series_df, partition_by=["column_name"])


def chart_tables_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    excluded_gameweeks: Sequence[int] | None = CANCELLED_GAMEWEEKS,
    export_csv: bool = False,
) -> DataFrame:
    """Write the heat map, line chart and histogram tables for every league and return control totals.

    ``source`` is the analysis job's output. If it contains raw tables instead, the manager summary is
    written to ``target`` first.
    """
    writer = Output(spark, target, export_csv)
    summary_df = _materialize_summary(source, writer)
    tables = {
        "manager_heatmap": charts.heat_maps(summary_df),
        "points_race": charts.build_points_series(summary_df),
        "rank_race": charts.build_rank_series(summary_df),
        "score_distribution": charts.build_score_histograms(
            summary_df, excluded_gameweeks
        ),
    }
    written_dfs = run_concurrently(
        spark, [partial(write_processed, writer, *table) for table in tables.items()]
    )
    return control_totals(dict(zip(tables, written_dfs)))


def listed_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return gameweek scores and manager names for current league members."""
    tables = Tables(spark, source)
    scores_df = deduplicate_scores(tables.manager_history).withColumnRenamed(
        "points", "gw_points"
    )
    return scores_df.join(members(tables.league_entries), MANAGER_KEY)


def manager_heatmap(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    metrics: Sequence[str] = charts.HEAT_MAP_METRICS,
) -> DataFrame:
    """Write a manager-by-gameweek pivot table of points, bench points, and attempted and successful transfers."""
    summary_df = (
        measure_gameweeks(build_summary_inputs(Tables(spark, source)))
        .where("is_listed")
        .fillna(0, metrics)
    )
    return write_processed(
        Output(spark, target), "manager_heatmap", charts.heat_maps(summary_df, metrics)
    )


def points_race(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each manager's running total by gameweek, starting from zero."""
    series_df = charts.build_points_series(listed_scores(spark, source))
    return write_processed(Output(spark, target), "points_race", series_df)


def rank_race(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write each current manager's league rank after every gameweek; former members still count in the ranking."""
    tables = Tables(spark, source)
    history_df = tables.manager_history
    rank = Rank("total_points_rank_by_gw", col("total_points"))
    ranked_df = with_group_columns(
        deduplicate_scores(history_df), LEAGUE_WEEK_KEY, [rank], sized_by=history_df
    )
    series_df = charts.build_rank_series(
        ranked_df.join(members(tables.league_entries), MANAGER_KEY)
    )
    return write_processed(Output(spark, target), "rank_race", series_df)


def score_distribution(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    excluded_gameweeks: Sequence[int] | None = CANCELLED_GAMEWEEKS,
    bins: int | None = None,
) -> DataFrame:
    """Write a histogram of each league's gameweek scores, excluding cancelled gameweeks by default."""
    histograms_df = charts.build_score_histograms(
        listed_scores(spark, source), excluded_gameweeks, bins
    )
    return write_processed(Output(spark, target), "score_distribution", histograms_df)


def player_ownership_timeline(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    element: int = DEFAULT_TIMELINE_PLAYER,
) -> DataFrame:
    """Write one player's points, owner and bench status for each league and gameweek."""
    tables = Tables(spark, source)
    timeline_df = charts.build_ownership_timeline(
        tables.player_history,
        tables.manager_picks,
        tables.elements,
        tables.league_entries,
        element,
    )
    return Output(spark, target).table(f"timelines/player_{element}", timeline_df)
