"""Test output folders, keyed tables and the merge jobs built on them."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.awkward import make_edge_case_season
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import SEASON_START, make_file_rows, write_tables
from touchline.incremental.keyed_table import KeyedTable
from touchline.plans import merges
from touchline.plans.managers_sql import MANAGER_SUMMARY
from touchline.runtime import materialize, get_shared_folder
from touchline.sources.filesystem import StoragePath
from touchline.sources.output import Output


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(StoragePath(spark, str(tmp_path)), ["k"])
    table.write_full(
        spark.createDataFrame(
            [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string"
        )
    )
    return table


def test_patch_replaces_all_rows_with_matching_keys(spark, keyed):
    snapshot_df = keyed.read()
    keyed.write_patch(spark.createDataFrame([(1, "x"), (3, "y")], keyed.schema))
    keyed.write_patch(
        spark.createDataFrame([(3, "z"), (3, "z"), (None, "n")], keyed.schema)
    )
    expected = [(None, "n"), (1, "x"), (2, "c"), (3, "z"), (3, "z")]
    assert collect_sorted_rows(KeyedTable.open(keyed.folder).read()) == expected
    assert snapshot_df.count() == 4
    keyed.compact()
    assert len(keyed.versions()) == 1 and collect_sorted_rows(keyed.read()) == expected


def test_insert_only_table_is_read_without_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(
        StoragePath(spark, str(tmp_path)), ["id"], max_patches=2, insert_only=True
    )
    for i in range(5):
        table.write_patch(spark.range(i, i + 1, numPartitions=1))
    assert [version.is_full for version in table.versions()] == [True, False, False]
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(KeyedTable.open(table.folder).read())
        == [(n,) for n in range(5)]
    )


def test_failed_write_leaves_table_unchanged(spark, keyed, tmp_path):
    original_rows = collect_sorted_rows(keyed.read())
    failing_df = spark.range(4).selectExpr(
        "1 AS k", "if(id > 2, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(PySparkException):
        keyed.write_patch(failing_df)
    assert collect_sorted_rows(keyed.read()) == original_rows

    uncommitted_path = str(tmp_path / "v0000000001-patch")
    spark.createDataFrame([(2, "half")], keyed.schema).write.mode("overwrite").parquet(
        uncommitted_path
    )
    assert collect_sorted_rows(keyed.read()) == original_rows
    keyed.write_patch(spark.createDataFrame([(1, "x")], keyed.schema))
    assert collect_sorted_rows(keyed.read()) == [(None, "d"), (1, "x"), (2, "c")]


@pytest.mark.parametrize(
    "merge",
    [
        merges.manager_history_upsert,
        merges.transactions_merge,
        merges.squad_replace_merge,
        merges.manager_summary_refresh,
    ],
)
def test_merge_is_idempotent(spark, awkward, tmp_path, merge):
    first_run, second_run = (
        merge(spark, awkward, tmp_path).toArrow() for _ in range(2)
    )
    assert_same_rows(second_run.drop("change"), first_run.drop("change"))
    assert len(first_run["change"].unique()) >= 3
    assert set(second_run["change"].to_pylist()) in (
        {"unchanged"},
        {"kept", "replaced"},
    )


def test_squad_merge_handles_nulls_and_duplicates(either, tmp_path):
    rows = [
        (None, 2, 7),
        (None, None, 8),
        (None, 1, None),
        (1, 1, 5),
        (3, 1, 6),
        (3, 1, 4),
        *[(2, 1, 9)] * 10,
    ]
    picks = [
        {"league_id": 1, "event": 1, **dict(zip(("entry", "slot", "element"), row))}
        for row in rows
    ]
    duplicate_picks = {"picks": [{"position": 1, "element": 3}] * 2}
    invalid_picks = {"picks": [{"position": 1}]}
    landed_files = make_file_rows(
        ("manager_1_1.json", duplicate_picks),
        ("manager_3_1.json", invalid_picks),
        ("manager_4_1.json", duplicate_picks),
    )
    input_dir = write_tables(
        tmp_path / "in", manager_picks=picks, league_files=landed_files
    )
    assert collect_sorted_rows(
        merges.squad_replace_merge(either, input_dir, tmp_path / "out").drop(
            "league_id", "event"
        )
    ) == [
        (None, 3, "8,7", "kept"),
        (1, 2, "3,3", "replaced"),
        (2, 1, "9", "kept"),
        (3, 2, "4,6", "kept"),
        (4, 2, "3,3", "added"),
    ]


def test_incremental_refresh_after_long_gap_matches_full_recompute(
    spark, awkward, tmp_path
):
    season = make_edge_case_season()
    for name in ("manager_history", "manager_picks", "league_transactions"):
        season[name] = [
            row
            for row in season[name]
            if row["fetched_at"] < SEASON_START + timedelta(weeks=4)
        ]
    merges.manager_summary_refresh(
        spark, write_tables(tmp_path / "early", **season), tmp_path / "out"
    )
    refreshed_df = merges.manager_summary_refresh(spark, awkward, tmp_path / "out")
    assert_same_rows(refreshed_df.drop("change"), run_sql(awkward, MANAGER_SUMMARY))


def test_writer_overwrites_only_previously_written_tables(spark, tmp_path):
    writer = Output(spark, tmp_path)
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        writer.table("mine", spark.range(1))
    with pytest.raises(ValueError):
        writer.table("a/..", spark.range(1))
    assert [writer.table("numbers", spark.range(n)).count() for n in (5, 2)] == [5, 2]
    assert (tmp_path / "mine/notes.txt").read_text() == "keep"


def test_rerun_removes_stale_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for num_rows in (3, 1):
        written_df = Output(session, tmp_path).table(
            "parts", session.range(num_rows).selectExpr("id", "id AS part"), ["part"]
        )
    assert collect_sorted_rows(written_df) == [(0, 0)]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_dir = (
        StoragePath(spark, get_shared_folder(spark)).absolute().removeprefix("file:")
    )
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
