"""End-to-end tests for job outputs, reruns, recovery and failure handling."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from touchline.plans import (
    audits,
    charts,
    charts_sql,
    players,
    season,
    season_sql,
    transfers,
    wrangle,
    wrangle_sql,
)
from touchline.plans.layout import TABLE_LAYOUTS
from touchline.plans.season import SeasonRun, SeasonSettings
from touchline.rules import MANAGER_KEY, SQUAD_KEY
from touchline.sources.output import Output
from touchline.sources.tables import MissingColumnsError, Tables


def test_rerun_overwrites_analysis_and_charts_use_new_output(
    spark, small_season, awkward, tmp_path
):
    processed_dir = tmp_path / "processed"
    wrangle.wrangle_run(spark, small_season, processed_dir)
    totals = wrangle.wrangle_run(spark, awkward, processed_dir).toArrow()
    assert_same_rows(totals, run_sql(awkward, wrangle_sql.ANALYSIS_CONTROL_TOTALS))

    for name, row_count in (
        totals.to_pandas().groupby("output_name").row_count.sum().items()
    ):
        export_dir = processed_dir / "csv" / TABLE_LAYOUTS[name].folder
        assert all(
            path.read_bytes().startswith(b"\xef\xbb\xbf")
            for path in export_dir.rglob("*.csv")
        )
        assert (
            spark.read.csv(
                str(export_dir), header=True, multiLine=True, escape='"', lineSep="\n"
            ).count()
            == row_count
        )
    assert (
        len(list(processed_dir.glob("squads/grouped/squad_totals/scope=*/level=*")))
        == 9
    )
    assert {"minutes", "detail"} < set(
        pq.read_table(processed_dir / "squads/annotated_history").column_names
    )

    chart_totals_df = charts.chart_tables_run(spark, processed_dir, tmp_path / "charts")
    assert_same_rows(chart_totals_df, run_sql(awkward, charts_sql.CHART_CONTROL_TOTALS))


def test_charts_reject_partially_written_summary(spark, tmp_path):
    (tmp_path / TABLE_LAYOUTS["manager_summary"].folder).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="never finished"):
        charts.chart_tables_run(spark, tmp_path)


@pytest.fixture
def altered(awkward, tmp_path):
    """Return a factory that copies the edge-case season (``awkward``) and transforms one table."""

    def copy_with_transform(name: str, transform) -> str:
        shutil.copytree(awkward, tmp_path / "in")
        pq.write_table(
            transform(pq.read_table(f"{awkward}/{name}.parquet")),
            tmp_path / f"in/{name}.parquet",
        )
        return str(tmp_path / "in")

    return copy_with_transform


def test_missing_column_fails_analysis_before_writing(spark, altered, tmp_path):
    source = altered("draft_choices", lambda table: table.drop("was_auto"))
    with pytest.raises(MissingColumnsError, match="draft_choices.*was_auto"):
        wrangle.wrangle_run(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_extra_player_columns_pass_through(spark, altered):
    source = altered(
        "elements", lambda table: table.append_column("shirt", table["id"])
    )
    assert players.annotated_players(spark, source).where("shirt = id").count() == 39


def test_season_run_resumes_after_crash(spark, awkward, tmp_path, monkeypatch):
    def fail_after_partial_write(_spark, _source, target, *_):
        spark.range(1).write.parquet(
            f"{target}/{TABLE_LAYOUTS['manager_summary'].folder}"
        )
        raise OSError("the application was lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(season, "wrangle_run", fail_after_partial_write)
        SeasonRun(spark, awkward, tmp_path).run()
    resumed_run = SeasonRun(spark, awkward, tmp_path)
    with pytest.raises(FileNotFoundError):
        resumed_run.summary()

    assert resumed_run.run() == ["processed", "charts"]
    assert SeasonRun(spark, awkward, tmp_path).run() == []
    assert_same_rows(
        resumed_run.summary(), run_sql(awkward, season_sql.LANDED_MANAGER_SUMMARY)
    )
    assert (
        len(list(tmp_path.glob("extracts/*.parquet")))
        == len(list(tmp_path.glob("extracts/csv/*")))
        == 15
    )
    assert len(list(tmp_path.glob("extracts/raw/all/kind=*"))) == 13
    reasons_df = (
        spark.read.parquet(str(tmp_path / "extracts/quarantine/all"))
        .select("verdict")
        .distinct()
    )
    assert reasons_df.count() == 5

    filtered_run = SeasonRun(
        spark,
        awkward,
        tmp_path,
        SeasonSettings(leagues=[2], first_gameweek=2, last_gameweek=3),
    )
    assert filtered_run.run(through="extracts") == ["extracts"]
    assert not resumed_run.is_finished("charts")
    picks_df = spark.read.parquet(str(tmp_path / "extracts/manager_picks.parquet"))
    assert set(collect_sorted_rows(picks_df, "league_id", "event")) == {(2, 2), (2, 3)}
    assert filtered_run.run() == ["processed", "charts"]
    compared_cols = [*SQUAD_KEY, "gw_points", "points_on_bench", "attempted_transfers"]
    expected_sql = f"FROM ({season_sql.LANDED_MANAGER_SUMMARY}) WHERE league_id = 2 AND event BETWEEN 2 AND 3"
    assert_same_rows(
        filtered_run.summary().select(*compared_cols),
        run_sql(awkward, expected_sql).select(compared_cols),
    )
    assert len(list(tmp_path.glob("charts/csv/*/*"))) == 4


@pytest.fixture(scope="module")
def exports(spark, awkward, tmp_path_factory) -> Output:
    """Export the edge-case season's raw tables as CSV, with an extra column in each and three invalid teams."""
    writer = Output(spark, tmp_path_factory.mktemp("exports"))
    tables = Tables(spark, awkward)
    invalid_teams_df = spark.createDataFrame(
        [(7, "Elm", ""), (8, "Fir", "FI"), (8, "Oak", "OA")], tables.teams.schema
    )
    for name in wrangle.RAW_TABLES:
        df = (
            tables.teams.union(invalid_teams_df)
            if name == "teams"
            else tables.read(name).replace("", "?")
        )
        writer.csv(name, df.withColumn("weight", lit(2.5)))
    return writer


def test_analysis_from_csv_matches_control_totals_and_keeps_extra_columns(
    spark, awkward, exports, tmp_path
):
    totals_df = wrangle.wrangle_csv(spark, exports.folder, tmp_path, export_csv=False)
    assert_same_rows(totals_df, run_sql(awkward, wrangle_sql.ANALYSIS_CONTROL_TOTALS))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected/teams"))
    assert collect_sorted_rows(rejected_df, "id", "_reason") == [
        (7, "null_short_name"),
        (8, "shared_key"),
        (8, "shared_key"),
    ]
    for name in (
        "annotated_players",
        "annotated_history",
        "transfer_log",
        "draft_review",
    ):
        assert set(
            pq.read_table(tmp_path / TABLE_LAYOUTS[name].folder)["weight"].to_pylist()
        ) == {2.5}
    accepted_df = Tables(spark, tmp_path / "accepted").elements
    assert_same_rows(accepted_df, Tables(spark, awkward).elements.replace("", "?"))


def test_csv_missing_required_column_fails_analysis(spark, awkward, exports, tmp_path):
    shutil.copytree(str(exports.folder), tmp_path / "in")
    Output(spark, tmp_path / "in").csv(
        "teams", Tables(spark, awkward).teams.drop("name")
    )
    with pytest.raises(MissingColumnsError, match="teams.*name"):
        wrangle.wrangle_csv(spark, tmp_path / "in", tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_measure_selection_accepts_extra_column_and_rejects_invalid_measure(
    spark, altered
):
    source = altered(
        "elements", lambda table: table.append_column("is_fit", table["id"].is_valid())
    )
    totals_df = wrangle.all_measure_totals(spark, source, measures=["is_fit"])
    expected_total = Tables(spark, source).elements.where("team IN (1, 2, 3)").count()
    assert totals_df.count() == 3
    assert collect_sorted_rows(
        totals_df.where("level = 'team_name'"), "measure", "total_sum"
    ) == [("is_fit", expected_total)]
    with pytest.raises(ValueError, match="news"):
        wrangle.all_measure_totals(spark, source, measures=["news"])


def test_line_chart_tables_use_selected_columns(spark, awkward, tmp_path):
    charts.summary_line_charts(spark, awkward, tmp_path, columns=["gw_points"])
    lines_df = charts.summary_line_charts(
        spark, tmp_path, tmp_path, columns=["gw_rank_by_gw", "gw_points_rank"]
    )
    assert set(collect_sorted_rows(lines_df, "column_name", "inverted")) == {
        ("gw_rank_by_gw", True),
        ("gw_points_rank", False),
    }
    assert len(list(tmp_path.glob("lines/summary/column_name=*"))) == 2
    with pytest.raises(ValueError, match="luck"):
        charts.summary_line_charts(spark, tmp_path, columns=["luck"])


def test_every_pick_is_either_clean_or_quarantined_with_its_squad(
    spark, small_season, tmp_path
):
    invalid_squads_df = audits.squad_validation(spark, small_season, tmp_path)
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/audits/picks/status={s}")
        for s in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.union(quarantine_df), Tables(spark, small_season).manager_picks
    )
    assert_same_rows(
        quarantine_df.select(*SQUAD_KEY).distinct(),
        invalid_squads_df.select(*SQUAD_KEY),
    )
    assert clean_df.join(invalid_squads_df, SQUAD_KEY).isEmpty()


def test_waivers_are_written_in_gameweek_order_per_manager(either, awkward, tmp_path):
    transfers.waiver_summary(either, awkward, tmp_path)
    summary = pq.read_table(
        tmp_path / TABLE_LAYOUTS["waiver_summary"].folder
    ).to_pandas()
    assert summary.groupby(MANAGER_KEY).event.is_monotonic_increasing.all()


def test_histograms_auto_detect_scoreless_gameweeks(spark, awkward):
    played_scores_sql = f"""SELECT league_id, gw_points AS points FROM ({charts_sql.LISTED_SCORES})
        QUALIFY bool_or(gw_points <> 0) OVER (PARTITION BY league_id, event)"""
    histogram_df = charts.score_distribution(spark, awkward, excluded_gameweeks=None)
    assert_same_rows(
        histogram_df,
        run_sql(
            awkward, charts_sql.build_histogram_sql(played_scores_sql, "league_id")
        ),
    )
