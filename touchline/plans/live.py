"""Streaming jobs. Each processes the data available in ``source`` and returns its output table.

Rerun a job with the same ``target`` to resume after a stop or to ingest newly added files. Results
are independent of micro-batch boundaries and row order.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.reshape import union_by_name
from touchline.rules import LEAGUE_KEY, LEAGUE_WEEK_KEY, MANAGER_KEY, SQUAD_KEY
from touchline.runtime import run_concurrently
from touchline.sources import documents
from touchline.sources.output import Output
from touchline.sources.tables import Tables
from touchline.streaming import live_scores, picks, scores, transfers
from touchline.streaming.sink import UpsertSink
from touchline.streaming.source import BACKLOG_BATCHES, read_table_stream


class _StreamingJob:
    """The input streams and the output folder of one streaming job."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, batches: int
    ):
        self.tables = Tables(spark, source)
        self.folder = Output(spark, target).folder
        self.batches = batches

    def stream(self, name: str) -> DataFrame:
        return read_table_stream(
            self.tables, name, self.folder / "staging", self.batches
        )

    def keep(
        self,
        name: str,
        updates_df: DataFrame,
        key_columns: list[str],
        insert_only: bool = False,
    ) -> UpsertSink:
        return UpsertSink(
            updates_df, key_columns, self.folder / name, insert_only=insert_only
        )


def stream_picks_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Upsert each manager's latest valid squad per gameweek, derive its picks, and quarantine failed fetches."""
    job = _StreamingJob(spark, source, target, batches)
    validated_df = documents.validate_files(
        job.stream("league_files"), [documents.MANAGER_PICKS]
    )
    squads_sink = job.keep("squads", picks.get_latest_squads(validated_df), SQUAD_KEY)
    quarantine_sink = job.keep(
        "quarantine", documents.rejected(validated_df), ["file_id"]
    )
    latest_squads_df, _ = run_concurrently(
        spark, [squads_sink.catch_up, quarantine_sink.catch_up]
    )
    squads_sink.derive(
        job.folder / "manager_picks", SQUAD_KEY, picks.current_picks
    ).catch_up()
    return picks.squad_overview(latest_squads_df)


def stream_standings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update every manager's latest total, best gameweek and league rank as scores arrive."""
    job = _StreamingJob(spark, source, target, batches)
    progress_sink = job.keep(
        "progress", scores.manager_progress(job.stream("manager_history")), MANAGER_KEY
    )
    progress_sink.catch_up()
    return progress_sink.derive(
        job.folder / "standings", LEAGUE_KEY, scores.with_league_rank, key=MANAGER_KEY
    ).catch_up()


def stream_bench_points(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Score picks as they arrive and update each manager's season totals for starters and bench."""
    job = _StreamingJob(spark, source, target, batches)
    squads_sink = job.keep(
        "squad_scores",
        picks.squad_scores(job.stream("manager_picks"), job.tables.player_history),
        SQUAD_KEY,
    )
    squads_sink.catch_up()
    return squads_sink.derive(
        job.folder / "season_bench_points", MANAGER_KEY, picks.season_totals
    ).catch_up()


def stream_squad_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Track the players added, removed and promoted between each squad and the previous one."""
    job = _StreamingJob(spark, source, target, batches)
    squads_sink = job.keep(
        "squad_members", picks.squad_members(job.stream("manager_picks")), SQUAD_KEY
    )
    squads_sink.catch_up()
    changes_table = squads_sink.derive(
        job.folder / "weekly_changes",
        MANAGER_KEY,
        picks.squad_changes,
        SQUAD_KEY,
        picks.changes_around,
    )
    return changes_table.catch_up()


def stream_live_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Score every squad as live gameweek documents arrive, and rescore when points are corrected."""
    job = _StreamingJob(spark, source, target, batches)
    kinds_by_table = {
        "game_files": documents.GAMEWEEK,
        "league_files": documents.MANAGER_PICKS,
    }
    validated_df = union_by_name(
        documents.validate_files(job.stream(table), [kind])
        for table, kind in kinds_by_table.items()
    )
    documents_sink = job.keep(
        "live_documents", live_scores.get_latest_documents(validated_df), SQUAD_KEY
    )
    quarantine_sink = job.keep(
        "live_quarantine", documents.rejected(validated_df), ["league_id", "file_id"]
    )
    run_concurrently(spark, [documents_sink.catch_up, quarantine_sink.catch_up])
    folder = job.folder / "live_scores"
    return documents_sink.derive(
        folder,
        LEAGUE_WEEK_KEY,
        live_scores.score_squads,
        SQUAD_KEY,
        live_scores.rescore,
    ).catch_up()


def stream_transfer_success(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Update each manager's transfer counts as transactions arrive, deduplicating redelivered transactions."""
    job = _StreamingJob(spark, source, target, batches)
    counts_df = transfers.running_transfer_counts(
        job.stream("league_transactions"), job.tables.league_entries
    )
    return job.keep("transfer_success", counts_df, MANAGER_KEY).catch_up()


def stream_waiver_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Aggregate waiver claims per player over 24-hour windows that slide every six hours."""
    job = _StreamingJob(spark, source, target, batches)
    demand_df = transfers.waiver_demand(job.stream("league_transactions"))
    return job.keep(
        "waiver_demand", demand_df, ["window_start", "element_in"]
    ).catch_up()


def stream_transfer_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Sessionize each manager's transfer requests; a late-arriving request can merge two sessions."""
    job = _StreamingJob(spark, source, target, batches)
    requests_df = transfers.deduplicate_requests(job.stream("league_transactions"))
    requests_sink = job.keep(
        "requests", requests_df, [*MANAGER_KEY, "id"], insert_only=True
    )
    sessions_table = requests_sink.derive(
        job.folder / "transfer_sessions",
        MANAGER_KEY,
        lambda df: transfers.sessionize(transfers.aggregate_request_windows(df)),
    )
    requests_sink.catch_up()
    return sessions_table.catch_up()


def stream_signing_usage(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Match accepted transfers to picks, in any arrival order, to check whether each signing started immediately."""
    job = _StreamingJob(spark, source, target, batches)
    combined_df = transfers.signings_and_squads(
        job.stream("league_transactions"), job.stream("manager_picks")
    )
    combined_sink = job.keep("signings_and_squads", combined_df, [*SQUAD_KEY, "id"])
    combined_sink.catch_up()
    return combined_sink.derive(
        job.folder / "signing_usage", SQUAD_KEY, transfers.signing_usage, key=["id"]
    ).catch_up()
