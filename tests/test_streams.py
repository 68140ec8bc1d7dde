"""Test that streaming jobs match the batch result regardless of arrival order and after crash recovery."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.catalog import REFERENCE_SQL
from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import as_arrow, make_file_rows, read_table
from touchline.incremental.derived import DerivedTable
from touchline.incremental.keyed_table import KeyedTable
from touchline.plans import live
from touchline.runtime import get_shared_folder
from touchline.sources.filesystem import StoragePath
from touchline.streaming.dedupe import deduplicate_by_id
from touchline.streaming.sink import UpsertSink

STREAMED_TABLES = {
    live.stream_picks_ingest: ["league_files"],
    live.stream_live_scores: ["game_files", "league_files"],
    live.stream_standings: ["manager_history"],
    live.stream_bench_points: ["manager_picks"],
    live.stream_squad_changes: ["manager_picks"],
    live.stream_transfer_success: ["league_transactions"],
    live.stream_waiver_demand: ["league_transactions"],
    live.stream_transfer_sessions: ["league_transactions"],
    live.stream_signing_usage: ["league_transactions", "manager_picks"],
}


def write_input_batch(input_dir: Path, name: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_crash_after_write_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    rows_by_table = {name: read_table(awkward, name) for name in STREAMED_TABLES[job]}
    for name, rows in rows_by_table.items():
        random.Random(3).shuffle(rows)
        write_input_batch(input_dir, name, rows[: len(rows) * 2 // 3])
    for static_table in ("player_history", "league_entries"):
        shutil.copy(f"{awkward}/{static_table}.parquet", input_dir)

    def simulate_crash(*_):
        raise OSError("the application was lost")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="was lost"
    ):
        patched.setattr(KeyedTable, "compact", simulate_crash)
        job(spark, input_dir, output_dir, batches=1)

    for name, rows in rows_by_table.items():
        write_input_batch(input_dir, name, rows[len(rows) // 3 :])
    assert_same_rows(
        job(spark, input_dir, output_dir, batches=1),
        run_sql(awkward, REFERENCE_SQL[job]),
    )


def test_bulk_redeliveries_are_deduplicated_before_state_store(spark, tmp_path):
    write_input_batch(
        tmp_path,
        "league_transactions",
        [{"id": 2**53 + offset} for offset in [0, 1, *[2] * 30_000]],
    )
    ids_df = deduplicate_by_id(
        spark.readStream.schema("id bigint").parquet(
            str(tmp_path / "league_transactions.parquet")
        )
    )
    sink = UpsertSink(ids_df, ["id"], StoragePath(spark, str(tmp_path / "ids")))
    query = sink.follow("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(sink.table.read()) == [
        (2**53,),
        (2**53 + 1,),
        (2**53 + 2,),
    ]
    metrics = query.recentProgress[0].stateOperators[0].customMetrics
    assert metrics["numDroppedDuplicateRows"] < 10 and "rocksdbPutCount" in metrics


def test_overwritten_single_file_source_is_reprocessed(spark, awkward, tmp_path):
    scores = read_table(awkward, "manager_history")
    for rows in (scores[:40], scores):
        pq.write_table(
            as_arrow("manager_history", rows), tmp_path / "manager_history.parquet"
        )
        standings_df = live.stream_standings(
            spark, tmp_path, tmp_path / "out", batches=1
        )
    assert_same_rows(
        standings_df, run_sql(awkward, REFERENCE_SQL[live.stream_standings])
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    def make_requests(*times: str) -> list[dict]:
        return [
            {
                "id": hash(time),
                "league_id": 1,
                "entry": 1,
                "added": f"2025-08-01T{time}Z",
            }
            for time in times
        ]

    def compute_session_sizes() -> list[int]:
        sessions_df = live.stream_transfer_sessions(
            spark, tmp_path / "in", tmp_path / "out", batches=1
        )
        return [
            size
            for _, size in collect_sorted_rows(sessions_df, "session_start", "requests")
        ]

    write_input_batch(
        tmp_path / "in",
        "league_transactions",
        make_requests("10:00:00", "11:00:00", "11:30:00.000001"),
    )
    assert compute_session_sizes() == [1, 1, 1]
    write_input_batch(tmp_path / "in", "league_transactions", make_requests("10:30:00"))
    assert compute_session_sizes() == [3, 1]
    assert compute_session_sizes() == [3, 1]


def test_sessions_keep_only_ids_as_state_and_count_edge_case_requests_once(
    spark, tmp_path
):
    def ingest_and_get_sessions(*rows: tuple) -> list[tuple]:
        batch = [
            {"league_id": 1, **dict(zip(("id", "entry", "added", "result"), row))}
            for row in rows
        ]
        write_input_batch(tmp_path / "in", "league_transactions", batch)
        sessions_df = live.stream_transfer_sessions(
            spark, tmp_path / "in", tmp_path / "out", batches=1
        )
        return collect_sorted_rows(sessions_df, "entry", "requests", "accepted")

    early_ts = "2025-08-01T10:00:00Z"
    late_ts = "2025-08-01T10:05:00Z"
    invalid_rows = [(None, 1, early_ts, "a"), (3, 1, None, "a"), (4, 1, "soon", "a")]
    assert ingest_and_get_sessions(
        *[(1, 1, early_ts, "a")] * 2, (2, None, early_ts, None), *invalid_rows
    ) == [(None, 1, 0), (1, 1, 1)]
    assert ingest_and_get_sessions(
        (1, 2, late_ts, "di"), (3, 1, late_ts, "a"), (5, None, late_ts, "a")
    ) == [(None, 2, 1), (1, 2, 2)]
    assert len(list((tmp_path / "out").glob("*/_checkpoint/state/*"))) == 1


def test_resuming_sessions_without_stored_requests_raises(spark, tmp_path):
    KeyedTable(
        StoragePath(spark, str(tmp_path / "out/transfer_sessions")), ["id"]
    ).write_full(spark.range(1), 5)
    write_input_batch(tmp_path / "in", "league_transactions", [])
    with pytest.raises(FileNotFoundError, match="new folder"):
        live.stream_transfer_sessions(spark, tmp_path / "in", tmp_path / "out")


def test_document_without_picks_clears_squad(spark, tmp_path):
    def read_output_table(name: str):
        return KeyedTable.open(StoragePath(spark, str(tmp_path / "out" / name))).read()

    squad = {"picks": [{"element": 7, "position": 1}, {"element": 8, "position": 12}]}
    landed_files = make_file_rows(
        ("manager_1_1.json", squad),
        ("manager_2_1.json", squad),
        ("manager_1_1.json", {"picks": []}),
        ("manager_2_1.json", "{"),
    )
    for batch in (landed_files[:2], landed_files[2:]):
        write_input_batch(tmp_path / "in", "league_files", batch)
        live.stream_picks_ingest(spark, tmp_path / "in", tmp_path / "out", batches=1)
    assert collect_sorted_rows(
        read_output_table("manager_picks"), "entry", "element", "played"
    ) == [(2, 7, True), (2, 8, False)]
    assert collect_sorted_rows(
        read_output_table("quarantine"), "file_id", "verdict"
    ) == [(4, "malformed")]


def test_running_stream_compacts_sink_and_updates_derived_table(spark, tmp_path):
    for entry in range(4):
        write_input_batch(tmp_path, "manager_history", [{"entry": entry}, {"entry": 0}])
    reader = spark.readStream.schema("entry bigint").option("maxFilesPerTrigger", 1)
    counts_df = (
        reader.parquet(str(tmp_path / "manager_history.parquet"))
        .groupBy("entry")
        .count()
    )
    base_dir = StoragePath(spark, str(tmp_path))
    sink = UpsertSink(counts_df, ["entry"], base_dir / "counts", max_patches=2)
    derived = sink.derive(
        base_dir / "doubled",
        ["entry"],
        lambda df: df.selectExpr("entry", "count * 2 AS twice"),
    )
    query = sink.follow("0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(sink.table.read()) == [
            (0, 5),
            (1, 1),
            (2, 1),
            (3, 1),
        ]
        assert collect_sorted_rows(derived.table.read()) == [
            (0, 10),
            (1, 2),
            (2, 2),
            (3, 2),
        ]
    finally:
        query.stop()
    for table in (sink.table, derived.table):
        assert [version.is_full for version in table.versions()] == [True, False]


def test_resuming_table_without_checkpoint_raises(spark, tmp_path):
    sink = UpsertSink(
        spark.readStream.format("rate").load(),
        ["value"],
        StoragePath(spark, str(tmp_path)),
    )
    sink.table.write_full(spark.createDataFrame([], sink.table.schema))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        sink.catch_up()


def test_new_squad_rewrites_changes_only_for_its_gameweek_and_the_next(spark, tmp_path):
    def ingest_and_get_written_rows(*events: int) -> list[tuple]:
        picks = [
            {"league_id": 1, "entry": 1, "event": event, "slot": 1, "element": event}
            for event in events
        ]
        write_input_batch(tmp_path / "in", "manager_picks", picks)
        live.stream_squad_changes(spark, tmp_path / "in", tmp_path / "out", batches=1)
        table = KeyedTable.open(
            StoragePath(spark, str(tmp_path / "out/weekly_changes"))
        )
        latest_version_df = spark.read.parquet(
            str(table.folder / table.versions()[-1].folder_name)
        )
        return collect_sorted_rows(latest_version_df, "event", "previous_event")

    assert ingest_and_get_written_rows(1, 2, 4, 5, 6) == [
        (2, 1),
        (4, 2),
        (5, 4),
        (6, 5),
    ]
    assert ingest_and_get_written_rows(7) == [(7, 6)]
    assert ingest_and_get_written_rows(3) == [(3, 2), (4, 3)]


def test_corrected_points_rescore_previously_ingested_squads(spark, tmp_path):
    def ingest_and_get_scores(name: str, batch: list[dict]) -> list[tuple]:
        write_input_batch(tmp_path / "in", name, batch)
        return [
            row[1:]
            for row in collect_sorted_rows(
                live.stream_live_scores(spark, tmp_path / "in", tmp_path / "out", 1)
            )
        ]

    def make_points_document(first_points: int, second_points: int) -> dict:
        stats_by_element = {
            "7": {"total_points": first_points, "minutes": 90},
            "8": {"total_points": second_points},
        }
        return {
            "elements": {
                element: {"stats": stats} for element, stats in stats_by_element.items()
            }
        }

    def make_picks_document(starter: int, substitute: int) -> dict:
        return {
            "picks": [
                {"element": starter, "position": 11},
                {"element": substitute, "position": 12},
            ]
        }

    gameweek_files = make_file_rows(
        ("gw_1.json", make_points_document(2, 5)),
        ("gw_1.json", make_points_document(6, 5)),
        ("gw_1.json", "{"),
    )
    squad_files = make_file_rows(
        *[
            (f"manager_{n}_1.json", body)
            for n, body in enumerate(
                [
                    make_picks_document(7, 8),
                    make_picks_document(8, 7),
                    make_picks_document(7, 9),
                ]
            )
        ]
    )
    write_input_batch(tmp_path / "in", "league_files", squad_files[:2])
    assert ingest_and_get_scores("game_files", gameweek_files[:1]) == [
        (0, 1, 2, 5, 1, 2),
        (1, 1, 5, 2, 0, 1),
    ]
    assert ingest_and_get_scores("game_files", gameweek_files[1:]) == [
        (0, 1, 6, 5, 1, 1),
        (1, 1, 5, 6, 0, 2),
    ]
    assert ingest_and_get_scores("league_files", squad_files[2:]) == [
        (0, 1, 6, 5, 1, 1.5),
        (1, 1, 5, 6, 0, 3),
        (2, 1, 6, 0, 1, 1.5),
    ]


def test_repeated_updates_clean_up_scratch_tables(spark, tmp_path):
    base_dir = StoragePath(spark, str(tmp_path))
    scratch_dir = StoragePath(spark, get_shared_folder(spark)) / "touchline"
    source = KeyedTable(base_dir / "source", ["id"])
    derived = DerivedTable(
        source,
        base_dir / "derived",
        ["id"],
        lambda df: df.selectExpr("id", "-id AS negated"),
    )
    initial_contents = scratch_dir.children()
    for i in range(10):
        source.write_patch(spark.range(i, i + 1, numPartitions=1))
        derived.catch_up()
    assert scratch_dir.children() == initial_contents
    assert collect_sorted_rows(derived.table.read()) == [(i, -i) for i in range(10)]
