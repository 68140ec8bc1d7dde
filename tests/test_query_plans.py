"""Test the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.analytics import charts, squads
from touchline.analytics.players import annotate_players
from touchline.ingest.extracts import MANAGER_PICKS
from touchline.operators import sizing
from touchline.operators.ranking import Rank, with_group_columns
from touchline.operators.statistics import describe
from touchline.plans import views
from touchline.plans import squads as squad_reports
from touchline.sources.documents import current_documents
from touchline.sources.tables import Tables


@pytest.fixture
def large(spark, small_season, monkeypatch) -> Tables:
    """Return tables planned as if the picks and all larger tables were too big to broadcast or repartition."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "SPREAD_BYTES_PER_TASK", 2**60)
    return Tables(session, small_season)


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key columns of each hash shuffle in the plan."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\),", plan)
    ]


def make_job_runner(job):
    return lambda tables: job(tables.spark, str(tables.folder))


def build_timeline(tables: Tables) -> DataFrame:
    return charts.build_ownership_timeline(
        tables.player_history,
        tables.manager_picks,
        tables.elements,
        tables.league_entries,
        30,
    )


@pytest.mark.parametrize(
    "job", [squad_reports.best_lineup, squad_reports.ownership_spells]
)
def test_picks_are_shuffled_once(large, plan, job):
    assert (
        sum(
            "entry" in keys
            for keys in get_shuffle_keys(plan(make_job_runner(job)(large)))
        )
        == 1
    )


def test_bench_points_pushes_down_slot_filter_and_prunes_columns(large, plan):
    physical_plan = plan(
        squads.sum_bench_points(large.manager_picks, large.player_history)
    )
    assert (
        "GreaterThan(slot,11)" in physical_plan
        and "is_captain" not in physical_plan
        and "minutes" not in physical_plan
    )


def test_unused_metrics_are_not_scanned(large, plan):
    assert "result#" not in plan(make_job_runner(views.bench_ratios)(large))


def test_documents_are_validated_once_and_pruned_before_shuffle(large, plan):
    physical_plan = plan(
        MANAGER_PICKS.rows(current_documents(large.league_files, MANAGER_PICKS.kind))
    )
    assert (
        len(get_shuffle_keys(physical_plan)) == 1
        and physical_plan.count("malformed") == 1
    )
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", physical_plan
    )


def test_lookup_above_size_limit_is_not_broadcast(large, plan, monkeypatch):
    assert "BroadcastExchange" in plan(
        make_job_runner(squad_reports.best_lineup)(large)
    )
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 0)
    assert "BroadcastExchange" not in plan(
        make_job_runner(squad_reports.best_lineup)(large)
    )


def test_oversized_group_rows_are_ranked_without_shuffle(cramped, small_season, plan):
    ranked_df = with_group_columns(
        Tables(cramped, small_season).draft_choices,
        ["league_id"],
        [Rank("r", col("pick"))],
    )
    oversized_branch = plan(ranked_df).split("\n   +- ", 1)[1]
    assert (
        "LeftSemi" in oversized_branch
        and "Window" not in oversized_branch
        and not get_shuffle_keys(oversized_branch)
    )


def test_extra_measures_add_no_scans_or_shuffles_for_oversized_groups(
    cramped, small_season, plan
):
    def count_operators(*measures: str) -> list[int]:
        physical_plan = plan(
            describe(
                Tables(cramped, small_season).player_history.select("event", *measures),
                ["event"],
            )
        )
        return [
            physical_plan.count(operator)
            for operator in ("FileScan", "Exchange hash", "Window ")
        ]

    assert count_operators("bonus") == count_operators(
        "bonus", "minutes", "saves", "assists", "ict_index", "detail"
    )
