"""Analysis job that builds all processed tables from the nine raw tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.analytics import (
    draft,
    managers,
    ownership,
    players,
    squads,
    totals,
    transfers,
)
from touchline.analytics.basics import members
from touchline.ingest.handover import exported_table, split_by_validity
from touchline.operators.sizing import tasks_for
from touchline.plans.layout import control_totals, write_processed
from touchline.plans.managers import build_summary_inputs
from touchline.runtime import materialize, run_concurrently
from touchline.sources.filesystem import StoragePath
from touchline.sources.output import Output
from touchline.sources.tables import Tables

RAW_TABLES = (
    "elements",
    "teams",
    "element_types",
    "player_history",
    "manager_picks",
    "league_entries",
    "league_transactions",
    "manager_history",
    "draft_choices",
)


def wrangle_run(
    spark: SparkSession, source: str, target: str | None = None, export_csv: bool = True
) -> DataFrame:
    """Write the twelve player, squad, transfer, manager and draft tables; return their control totals.

    All inputs are validated before any writes. Subject areas run concurrently, and aggregate
    tables are built from their subject area's written table to avoid rereading the raw data. Shared
    inputs are computed once: annotated players, manager names and pick counts.
    """
    tables = Tables(spark, source, inspect=True)
    writer = Output(spark, target, export_csv)
    run_concurrently(spark, [partial(getattr, tables, name) for name in RAW_TABLES])
    elements = tables.elements
    matches = tables.player_history
    picks = tables.manager_picks
    transactions = tables.league_transactions
    written_tables: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written_tables[name] = write_processed(writer, name, df)
        return written_tables[name]

    annotated_players, entries, pick_counts = run_concurrently(
        spark,
        [
            lambda: write(
                "annotated_players",
                players.annotate_players(elements, tables.teams, tables.element_types),
            ),
            lambda: materialize(members(tables.league_entries)),
            lambda: materialize(ownership.pick_counts(picks)),
        ],
    )
    num_tasks = tasks_for(pick_counts, row_weight=col("picks"))

    def write_manager_tables() -> None:
        inputs = build_summary_inputs(tables)._replace(entries=entries)
        summary = write("manager_summary", managers.summarize_managers(inputs))
        write("manager_statistics", managers.describe_managers(summary))

    def write_draft_tables() -> None:
        owners = ownership.latest_owners(matches, picks, elements, entries)
        review = write(
            "draft_review",
            draft.review_draft(tables.draft_choices, elements, entries, owners),
        )
        write("draft_totals_by_manager", draft.totals_by_manager(review))
        write("draft_totals_by_round", draft.totals_by_round(review))

    def write_history_table() -> None:
        write(
            "annotated_history",
            ownership.annotate_matches(
                matches, picks, annotated_players, entries, pick_counts, num_tasks
            ),
        )

    run_concurrently(
        spark,
        [
            write_manager_tables,
            write_draft_tables,
            write_history_table,
            lambda: write(
                "player_totals", players.aggregate_player_stats(annotated_players)
            ),
            lambda: write(
                "squad_totals", squads.total_squads(picks, matches, tasks=num_tasks)
            ),
            lambda: write(
                "transfer_log",
                transfers.enrich_transfers(transactions, entries, elements),
            ),
            lambda: write(
                "transfer_success",
                transfers.compute_success_rates(transactions, entries),
            ),
            lambda: write(
                "waiver_summary", transfers.summarize_waivers(transactions, entries)
            ),
        ],
    )
    return control_totals(written_tables)


def wrangle_csv(
    spark: SparkSession, source: str, target: str | None = None, export_csv: bool = True
) -> DataFrame:
    """Run the analysis on CSV exports of the nine raw tables, read from ``<source>/<table name>/``.

    Rows with a null in a required column or a duplicate key are written to ``rejected/``.
    Valid rows are written as typed tables to ``accepted/``, which is the input to the analysis.
    """
    writer = Output(spark, target)
    source_dir = StoragePath(spark, str(source))
    csv_tables = run_concurrently(
        spark, [partial(exported_table, source_dir, name) for name in RAW_TABLES]
    )

    def ingest_table(name: str, df: DataFrame) -> None:
        valid_df, rejected_df = split_by_validity(df, name)
        writer.parquet(f"accepted/{name}.parquet", valid_df)
        writer.parquet(f"rejected/{name}", rejected_df)

    run_concurrently(
        spark, [partial(ingest_table, *table) for table in zip(RAW_TABLES, csv_tables)]
    )
    return wrangle_run(
        spark, str(writer.folder / "accepted"), str(writer.folder), export_csv
    )


def all_measure_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    measures: Sequence[str] | None = None,
) -> DataFrame:
    """Write the twelve player and squad totals of ``measures`` (default: all numeric columns); return a summary."""
    tables = Tables(spark, source)
    inspected_tables = Tables(spark, source, inspect=True)
    writer = Output(spark, target)
    subjects = {
        "players": (
            inspected_tables.elements,
            partial(totals.player_measures, tables.teams, tables.element_types),
        ),
        "squads": (
            inspected_tables.player_history,
            partial(totals.squad_measures, tables.manager_picks),
        ),
    }
    known_measures = {
        name for df, _ in subjects.values() for name in totals.get_measure_columns(df)
    }
    if unknown_measures := sorted(set(measures or ()) - known_measures):
        raise ValueError(
            f"Neither players nor matches have the numeric column(s) {', '.join(unknown_measures)}."
        )

    def write_totals(subject: str) -> totals.Totals:
        df, aggregate = subjects[subject]
        aggregated = aggregate(
            df,
            [
                name
                for name in totals.get_measure_columns(df)
                if measures is None or name in measures
            ],
        )
        output_dir = f"{subject}/grouped/measure_totals"
        return aggregated._replace(
            table=writer.table(
                output_dir, aggregated.table, partition_by=["scope", "level"]
            )
        )

    return totals.summarize_totals(
        *run_concurrently(
            spark, [partial(write_totals, subject) for subject in subjects]
        )
    )
