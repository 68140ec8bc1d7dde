"""Storage layout of the processed tables, and the control totals used to verify a run's output."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from touchline.functions.numbers import sum_or_zero
from touchline.operators.reshape import union_by_name
from touchline.rules import GAMEWEEK_COLUMNS
from touchline.sources.output import Output


class TableLayout(NamedTuple):
    """A table's output folder, the SQL expression summed for its control total, and its partition columns."""

    folder: str
    control: str
    partition_by: tuple[str, ...] = ()


_GAMEWEEK_SUM_EXPR = " + ".join(
    f"coalesce({name}, 0)" for name in GAMEWEEK_COLUMNS.values()
)

TABLE_LAYOUTS = {
    "annotated_players": TableLayout("players/annotated_players", "total_points"),
    "player_totals": TableLayout(
        "players/grouped/player_totals", "total_points", ("level",)
    ),
    "annotated_history": TableLayout(
        "squads/annotated_history", "if(ideal, total_points, 0)"
    ),
    "squad_totals": TableLayout(
        "squads/grouped/squad_totals", "total_points", ("scope", "level")
    ),
    "transfer_log": TableLayout("transfers/transfer_log", "event"),
    "transfer_success": TableLayout(
        "transfers/grouped/transfer_success", "successful_transfers", ("level",)
    ),
    "waiver_summary": TableLayout("transfers/grouped/waiver_summary", "failed"),
    "manager_summary": TableLayout("managers/manager_summary", "points_inc_bench_rank"),
    "manager_statistics": TableLayout(
        "managers/grouped/manager_statistics", "gw_points_nunique", ("level",)
    ),
    "draft_review": TableLayout("draft/draft_review", "current_points"),
    "draft_totals_by_manager": TableLayout(
        "draft/grouped/draft_totals_by_manager", "auto_picks"
    ),
    "draft_totals_by_round": TableLayout(
        "draft/grouped/draft_totals_by_round", "current_points"
    ),
    "manager_heatmap": TableLayout(
        "heat_maps/manager_heatmap", _GAMEWEEK_SUM_EXPR, ("metric",)
    ),
    "points_race": TableLayout("lines/points_race", "total_points"),
    # Doubled to get an integer, because tied managers share an average rank that can end in .5.
    "rank_race": TableLayout("lines/rank_race", "2 * total_points_rank_by_gw"),
    "score_distribution": TableLayout(
        "histograms/score_distribution", "bin * frequency"
    ),
}


def write_processed(output: Output, name: str, frame: DataFrame) -> DataFrame:
    layout = TABLE_LAYOUTS[name]
    return output.table(layout.folder, frame, layout.partition_by)


def control_totals(written_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and control total for each written table and league."""

    def select_control_values(name: str, df: DataFrame) -> DataFrame:
        league_columns = [column for column in df.columns if column == "league_id"]
        control_value = expr(TABLE_LAYOUTS[name].control).cast("bigint")
        return df.select(
            lit(name).alias("output_name"),
            *league_columns,
            control_value.alias("control"),
        )

    return (
        union_by_name(
            select_control_values(name, df) for name, df in written_tables.items()
        )
        .groupBy("output_name", "league_id")
        .agg(
            count("*").alias("row_count"), sum_or_zero("control").alias("control_total")
        )
    )
