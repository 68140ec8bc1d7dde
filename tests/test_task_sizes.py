"""Test that task count, not task size, grows with the input, and that wide rows are not shuffled."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name

from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_file_rows, write_tables
from touchline.analytics import squads, totals
from touchline.analytics.players import annotate_players
from touchline.ingest import handover
from touchline.ingest.intake import IngestBatch
from touchline.operators import sizing
from touchline.operators.dedupe import first_per_group
from touchline.operators.statistics import describe_subsets
from touchline.plans import merges
from touchline.plans.extract import ingest_managers
from touchline.sources.tables import Tables

NUM_MANAGERS = 200
ROWS_PER_TASK = 20


@pytest.fixture
def season(spark, tmp_path, monkeypatch) -> Tables:
    """Build two gameweeks where every manager starts player 1 and benches player 12, with duplicate picks and tiny tasks."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    player_weeks = [
        {"element": element, "event": event} for element in (1, 12) for event in (1, 2)
    ]
    picks = [
        {"league_id": 1, "entry": entry, "slot": row["element"], **row}
        for entry in range(NUM_MANAGERS)
        for row in player_weeks
    ]
    input_dir = write_tables(
        tmp_path / "in",
        manager_picks=picks * 2,
        player_history=[
            {"id": i, "total_points": row["element"], **row}
            for i, row in enumerate(player_weeks)
        ],
        elements=[{"id": element, "element_type": 1} for element in (1, 12)],
        element_types=[{"id": 1, "singular_name_short": "GKP"}],
        league_entries=[
            {"id": entry, "league_id": 1, "entry_id": entry}
            for entry in range(NUM_MANAGERS)
        ],
    )
    return Tables(session, input_dir)


def get_max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_squads_are_aggregated_in_tasks_of_bounded_size(season):
    totals_df = squads.total_squads(
        season.manager_picks, season.player_history, ["total_points"]
    )
    assert (
        get_max_partition_rows(totals_df.where("level = 'entry'")) <= 2 * ROWS_PER_TASK
    )
    assert collect_sorted_rows(
        totals_df.groupBy("level", "scope", "total_points").count()
    ) == [
        *[
            ("entry", scope, points, NUM_MANAGERS)
            for scope, points in (("all", 26), ("played", 2), ("subs", 24))
        ],
        *[
            ("entry_event", scope, points, 2 * NUM_MANAGERS)
            for scope, points in (("all", 13), ("played", 1), ("subs", 12))
        ],
        *[
            ("event", scope, points, 2)
            for scope, points in (("all", 13), ("played", 200), ("subs", 2400))
        ],
    ]


def test_measures_are_unpivoted_after_aggregation(spark, capsys):
    rows = [("all", "entry", 1, 2.0, None), ("all", "entry", 1, 5.0, None)]
    df = spark.createDataFrame(
        rows,
        "scope string, level string, league_id bigint, bonus double, event_ double",
    )
    summary_df = totals.summarize_totals(
        totals.Totals(df, {"bonus": "bonus", "event": "event_"})
    )
    assert not re.search(r"keys=\[[^\]]*measure#", get_query_plan(summary_df, capsys))
    assert collect_sorted_rows(summary_df) == [
        ("all", "entry", 1, "bonus", 2, 7.0, 2.0, 5.0)
    ]


def test_grouping_set_expansion_tasks_scale_with_row_count(season, capsys):
    df = season.spark.range(10 * ROWS_PER_TASK).selectExpr(
        "id % 2 AS a", "id % 5 AS b", "id AS v"
    )
    stats_df = describe_subsets(df, ["a", "b"], {"v": ["nunique"]})
    partition_counts = re.findall(
        r"hashpartitioning\(_measure#[^)]*, (\d+)\), REPARTITION_BY_NUM",
        get_query_plan(stats_df, capsys),
    )
    assert partition_counts == [
        str(max(30, season.spark.sparkContext.defaultParallelism))
    ]
    assert set(collect_sorted_rows(stats_df, "level", "v_nunique")) == {
        ("a", 100),
        ("b", 40),
        ("a_b", 20),
    }


def test_documents_are_sorted_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    body = '{"picks": []}'
    monkeypatch.setattr(
        sizing, "TEXT_BYTES_PER_TASK", ROWS_PER_TASK * len(body), raising=False
    )
    landed_files = [(f"manager_{entry}_1.json", body) for entry in range(NUM_MANAGERS)]
    current_df = IngestBatch(
        Tables(
            spark,
            write_tables(
                tmp_path, league_files=make_file_rows(*landed_files, *landed_files)
            ),
        ).league_files
    ).current
    assert (
        max(
            row_count
            for _, row_count in current_df.groupBy(input_file_name()).count().collect()
        )
        <= ROWS_PER_TASK
    )
    assert collect_sorted_rows(current_df, "file_id") == [
        (NUM_MANAGERS + i,) for i in range(1, NUM_MANAGERS + 1)
    ]


def test_validation_sorts_only_rows_with_duplicate_keys(table, monkeypatch):
    input_counts = []

    def spy_first_per_group(df, keys, order):
        input_counts.append(df.count())
        return first_per_group(df, keys, order)

    monkeypatch.setattr(handover, "first_per_group", spy_first_per_group)
    unique_rows = [(1, "a", "A"), (2, "b", None)]
    conflicting_rows = [(3, "c", "C"), (3, "d", "D")]
    duplicate_rows = [(4, "e", "E"), (None, "f", "F")] * 2
    valid_df, rejected_df = handover.split_by_validity(
        table(
            "teams",
            "id name short_name",
            unique_rows + conflicting_rows + duplicate_rows,
        ),
        "teams",
    )
    assert input_counts == [len(conflicting_rows + duplicate_rows)]
    assert collect_sorted_rows(valid_df, "id") == [(1,), (4,)]
    expected_reasons = [
        ("b", "null_short_name"),
        ("c", "shared_key"),
        ("d", "shared_key"),
        ("f", "null_id"),
    ]
    assert collect_sorted_rows(rejected_df, "name", "_reason") == expected_reasons


def test_repeated_fetches_of_one_path_are_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 2 * ROWS_PER_TASK)
    files_df = spark.range(10 * ROWS_PER_TASK).selectExpr(
        "id AS file_id", "'game.json' AS path", "'{}' AS body"
    )
    repartitioned_df = sizing.repartition_by_text_bytes(
        files_df, ["path"], "body", "file_id"
    )
    assert (
        repartitioned_df.count() == 10 * ROWS_PER_TASK
        and get_max_partition_rows(repartitioned_df) <= 2 * ROWS_PER_TASK
    )


def test_stored_and_landed_picks_are_merged_in_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10 * ROWS_PER_TASK)
    slots = range(1, 16)
    picks = [
        {"league_id": 1, "entry": n, "event": 1, "slot": s, "element": s}
        for n in range(NUM_MANAGERS)
        for s in slots
    ]
    body = {"picks": [{"position": slot, "element": slot} for slot in slots]}
    landed_files = make_file_rows(
        *[(f"manager_{entry}_2.json", body) for entry in range(NUM_MANAGERS)]
    )
    input_dir = write_tables(
        tmp_path / "in", manager_picks=picks, league_files=landed_files
    )
    merged_df = merges.squad_replace_merge(spark, input_dir, tmp_path / "out")
    part_files = (tmp_path / "out/manager_picks").rglob("part-*")
    assert (
        max(pq.read_metadata(path).num_rows for path in part_files)
        <= 20 * ROWS_PER_TASK
    )
    squad = ",".join(map(str, slots))
    assert collect_sorted_rows(merged_df.groupBy("change", "squad").count()) == [
        ("added", squad, NUM_MANAGERS),
        ("kept", squad, NUM_MANAGERS),
    ]
