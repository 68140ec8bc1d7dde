"""Test that data shared by several analysis steps is read and computed only once."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from touchline.analytics import squads
from touchline.analytics.basics import members
from touchline.ingest import handover
from touchline.operators import sizing
from touchline.plans import wrangle, wrangle_sql
from touchline.plans.layout import write_processed
from touchline.sources.tables import Tables


def count_column_scans(column: str, df: DataFrame) -> int:
    """Count the scans that read ``column`` in the final plan, or in the initial plan if ``df`` has not run."""
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plan))


@pytest.mark.parametrize("inspect", [False, True])
def test_squad_totals_by_manager_and_by_league_share_one_scan(spark, awkward, inspect):
    tables = Tables(spark, awkward, inspect)
    totals_df = squads.total_squads(tables.manager_picks, tables.player_history)
    assert totals_df.collect() and count_column_scans("slot", totals_df) == 1


def test_analysis_reuses_names_players_and_counts_across_tables(
    spark, awkward, tmp_path, monkeypatch
):
    written_dfs = {}

    def spy_write_processed(output, name, df):
        written_dfs[name] = df
        return write_processed(output, name, df)

    monkeypatch.setattr(wrangle, "write_processed", spy_write_processed)
    for module in (sizing, squads):
        monkeypatch.setattr(
            module,
            "tasks_for",
            lambda *_: pytest.fail("A step counted the picks again."),
        )
    totals_df = wrangle.wrangle_run(spark, awkward, tmp_path, export_csv=False)
    assert_same_rows(totals_df, run_sql(awkward, wrangle_sql.ANALYSIS_CONTROL_TOTALS))
    assert [
        name
        for name, df in written_dfs.items()
        if count_column_scans("singular_name_short", df)
    ] == ["annotated_players"]
    assert not any(count_column_scans("entry_id", df) for df in written_dfs.values())


def test_members_does_not_reaggregate_its_own_output(table):
    rows = [(2, 5, "B"), (1, 5, "A"), (3, None, "C"), (4, 6, None)]
    members_df = members(table("league_entries", "id entry_id short_name", rows))
    assert members(members_df) is members_df and collect_sorted_rows(members_df) == [
        (1, 5, "A"),
        (1, 6, None),
    ]


@pytest.mark.parametrize(
    ("rows", "kept", "reasons"),
    [
        (
            [(1, "a", "A"), (2, "b", None), (None, "c", "C")],
            [(1, "a", "A")],
            [("null_id",), ("null_short_name",)],
        ),
        ([], [], []),
    ],
)
def test_validation_skips_comparison_and_join_when_keys_are_unique(
    table, rows, kept, reasons
):
    valid_df, rejected_df = handover.split_by_validity(
        table("teams", "id name short_name", rows), "teams"
    )
    assert (
        collect_sorted_rows(valid_df) == kept
        and collect_sorted_rows(rejected_df, "_reason") == reasons
    )
    assert [
        count_column_scans("id", df.select("id")) for df in (valid_df, rejected_df)
    ] == [1, 1]
