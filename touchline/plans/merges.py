"""Incremental jobs that merge newly landed data into stored tables.

Each job maintains a ``KeyedTable`` in ``target``, initialized from the table in ``source`` on the first
run. A merge commits the changed rows atomically, so an interrupted job leaves either the old table or
the new one, and merges are idempotent. The ``change`` column of the returned DataFrame holds each
row's change type.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array, struct

from touchline.functions.arrays import comma_joined
from touchline.incremental.keyed_table import KeyedTable
from touchline.incremental.merge import get_latest_records, replace_groups, upsert
from touchline.incremental.summary import MaterializedSummary
from touchline.ingest import extracts
from touchline.ingest.intake import IngestBatch
from touchline.operators.changes import UPDATED
from touchline.operators.dedupe import deduplicate_within_groups
from touchline.operators.sizing import (
    Transform,
    dispatch_by_group_size,
    repartition_by_row_count,
    tasks_for,
)
from touchline.plans.managers import build_summary_inputs
from touchline.rules import SQUAD_PARTITION_KEY, SQUAD_KEY, SQUAD_SIZE
from touchline.runtime import run_concurrently
from touchline.sources.documents import FILE_KEY
from touchline.sources.landing import read_landed_files
from touchline.sources.output import Output
from touchline.sources.tables import Tables


def _load_target_and_updates(
    source: str,
    writer: Output,
    extract: extracts.Extract,
    key_columns: Sequence[str],
    initial_df: DataFrame,
    newest_per: Sequence[str] = FILE_KEY,
    drop_copies: Transform | None = None,
    rows_per_document: int | None = None,
) -> tuple[KeyedTable, DataFrame]:
    """Return the target table, initialized from ``initial_df`` if new, and the rows of the latest valid documents.

    ``drop_copies`` deduplicates ``initial_df`` and runs only if the table is new. Given an estimate of
    ``rows_per_document``, the updates are repartitioned by ``key_columns`` into partitions of bounded size.
    """
    spark, kinds = writer.spark, [extract.kind]
    table = KeyedTable(
        writer.folder / extract.name, key_columns, initial_df.schema.toNullable()
    )

    def initialize_table() -> None:
        if not table.exists():
            table.write_full(drop_copies(initial_df) if drop_copies else initial_df)

    def load_updates() -> DataFrame:
        batch = IngestBatch(read_landed_files(spark, source, kinds), kinds, newest_per)
        batch.write(writer, extract.kind.name)
        df = extract.rows(batch.current)
        return (
            repartition_by_row_count(
                df, key_columns, tasks_for(batch.current, rows_per_document)
            )
            if rows_per_document
            else df
        )

    return table, run_concurrently(spark, [load_updates, initialize_table])[0]


def manager_history_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert scores from landed manager documents, covering new gameweeks, new leagues and corrections."""
    stored = Tables(spark, source).manager_history.distinct()
    value_columns = ["points", "total_points"]
    table, landed = _load_target_and_updates(
        source, Output(spark, target), extracts.MANAGER_HISTORY, SQUAD_KEY, stored
    )
    updates = get_latest_records(
        landed.dropna(subset=[*SQUAD_KEY, *value_columns]), SQUAD_KEY
    )
    return upsert(table, updates, {UPDATED: value_columns}).select(
        *SQUAD_KEY, *value_columns, "change"
    )


def transactions_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert transactions from landed documents, inserting new ones and updating pending ones with their results."""
    stored = Tables(spark, source).league_transactions.distinct()
    table, landed = _load_target_and_updates(
        source, Output(spark, target), extracts.TRANSACTIONS, ["id"], stored
    )
    value_columns = [
        name for name in stored.columns if name not in ("id", "fetched_at")
    ]
    return upsert(
        table,
        get_latest_records(landed.dropna(subset="id"), ["id"]),
        {UPDATED: value_columns},
    ).drop("fetched_at")


def _deduplicate_picks(picks: DataFrame) -> DataFrame:
    """Deduplicate picks in partitions of bounded size. Skewed squads are partially deduplicated before the shuffle."""
    return dispatch_by_group_size(
        picks,
        SQUAD_PARTITION_KEY,
        small=lambda df: deduplicate_within_groups(
            repartition_by_row_count(df, SQUAD_PARTITION_KEY, tasks_for(picks)),
            SQUAD_PARTITION_KEY,
        ),
        large=lambda df: deduplicate_within_groups(df, SQUAD_PARTITION_KEY),
    )


def _list_squads(picks: DataFrame) -> DataFrame:
    """Aggregate a stored picks table to one row per squad, using partitions of bounded size."""
    sorted_picks = sort_array(collect_list(struct("slot", "element")))
    squads = repartition_by_row_count(picks, SQUAD_KEY).groupBy(*SQUAD_KEY)
    return squads.agg(
        count("*").alias("pick_count"),
        comma_joined(sorted_picks["element"]).alias("squad"),
    )


def squad_replace_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge landed picks documents into the stored picks by replacing whole squads; return one row per squad.

    A document with no valid picks leaves the stored squad unchanged.
    """
    writer = Output(spark, target)
    stored = Tables(spark, source).manager_picks
    table, landed = _load_target_and_updates(
        source,
        writer,
        extracts.MANAGER_PICKS,
        SQUAD_KEY,
        stored,
        newest_per=SQUAD_KEY,
        drop_copies=_deduplicate_picks,
        rows_per_document=SQUAD_SIZE,
    )
    squads = replace_groups(
        table, landed.dropna(subset=["slot", "element"]), _list_squads
    )
    return squads.select(*SQUAD_KEY, "pick_count", "squad", "change")


def manager_summary_refresh(
    spark: SparkSession, source: str, target: str | None = None, days: float = 7
) -> DataFrame:
    """Incrementally refresh the stored manager summary with recent data, including late-arriving rows.

    The lookback window starts ``days`` before the latest score was fetched, and a new ``target`` is initialized
    from older rows. A row whose metrics are unchanged but whose ranks changed is marked ``reranked``.
    """
    inputs = build_summary_inputs(Tables(spark, source))
    summary = MaterializedSummary(Output(spark, target).folder)
    latest_fetched_at = inputs.history.agg(F.max("fetched_at")).first()[0]
    cutoff = (
        latest_fetched_at - timedelta(days=days) if latest_fetched_at else datetime.min
    )
    if not summary.exists():
        summary.begin(inputs, cutoff)
    return summary.refresh(inputs, cutoff)
