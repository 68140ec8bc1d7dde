"""Squad tables built from streams of picks and picks documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    collect_set,
    inline_outer,
    lag,
    size,
    sort_array,
    struct,
    when,
)

from touchline.analytics.basics import sum_weekly_points
from touchline.functions.arrays import array_sum, comma_joined
from touchline.functions.game import is_starter
from touchline.functions.json_text import json_items
from touchline.functions.numbers import or_zero
from touchline.incremental.derived import filter_affected_rows
from touchline.incremental.keyed_table import TOMBSTONE_COLUMN
from touchline.ingest.extracts import AUTO_SUBS, MANAGER_PICKS
from touchline.rules import MANAGER_KEY, PLAYER_WEEK_KEY, SQUAD_KEY
from touchline.sources.documents import accepted
from touchline.sources.schemas import as_struct


def _array_size(column: Column | str) -> Column:
    return size(column).cast("bigint")


def get_latest_squads(validated_documents: DataFrame) -> DataFrame:
    """Stream the latest valid picks document, keyed by squad."""
    picks, subs = (
        json_items(col("body"), extract.key, as_struct(extract.fields))
        for extract in (MANAGER_PICKS, AUTO_SUBS)
    )
    parsed = struct(
        "fetched_at",
        "file_id",
        picks.alias("picks"),
        _array_size(subs).alias("sub_count"),
    )
    return (
        accepted(validated_documents)
        .groupBy(*SQUAD_KEY)
        .agg(F.max(parsed).alias("newest"))
        .select(*SQUAD_KEY, "newest.*")
    )


def current_picks(squads: DataFrame) -> DataFrame:
    """Explode the persisted :func:`get_latest_squads` output into one row per pick.

    A document with no picks produces a tombstone that deletes the squad's previous picks.
    """
    tombstone = (size("picks") == 0).alias(TOMBSTONE_COLUMN)
    return MANAGER_PICKS.finish(
        squads.select(
            *SQUAD_KEY, inline_outer("picks"), "file_id", "fetched_at", tombstone
        )
    )


def squad_overview(squads: DataFrame) -> DataFrame:
    """Summarize the persisted :func:`get_latest_squads` output with counts and the starters in slot order."""
    lineup = sort_array(F.filter("picks", lambda pick: is_starter(pick["position"])))
    starters = comma_joined(lineup["element"]).alias("starters")
    return squads.select(
        *SQUAD_KEY,
        "file_id",
        _array_size("picks").alias("pick_count"),
        "sub_count",
        starters,
    )


def squad_scores(picks: DataFrame, matches: DataFrame) -> DataFrame:
    """Stream starter and bench points, keyed by squad.

    State is stored as a set of (slot, points) pairs per squad, which deduplicates picks at a fraction
    of the cost of one state row per pick.
    """
    pick = struct("slot", or_zero("points").alias("points"))
    squads = (
        picks.join(sum_weekly_points(matches), PLAYER_WEEK_KEY, "left")
        .groupBy(*SQUAD_KEY)
        .agg(
            collect_set(when(is_starter(), pick))["points"].alias("started"),
            collect_set(when(~is_starter(), pick))["points"].alias("benched"),
        )
    )
    return squads.select(
        *SQUAD_KEY,
        (_array_size("started") + _array_size("benched")).alias("picks"),
        array_sum("started").alias("starter_points"),
        array_sum("benched").alias("points_on_bench"),
        array_max("benched").alias("best_benched"),
    )


def season_totals(squads: DataFrame) -> DataFrame:
    """Aggregate the persisted :func:`squad_scores` output per manager."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("picks", "starter_points", "points_on_bench")
    ]
    return squads.groupBy(*MANAGER_KEY).agg(
        *sum_exprs, F.max("best_benched").alias("best_benched")
    )


def squad_members(picks: DataFrame) -> DataFrame:
    """Stream the sets of ``players`` and ``starters``, keyed by squad."""
    starter = when(is_starter(), col("element"))
    return picks.groupBy(*SQUAD_KEY).agg(
        collect_set("element").alias("players"), collect_set(starter).alias("starters")
    )


def squad_changes(squads: DataFrame) -> DataFrame:
    """Compare each squad in the persisted :func:`squad_members` output with the manager's previous squad."""
    previous_squad = lag(struct("event", "players", "starters")).over(
        Window.partitionBy(*MANAGER_KEY).orderBy("event")
    )
    previous_bench = array_except("before.players", "before.starters")
    return (
        squads.withColumn("before", previous_squad)
        .dropna(subset="before")
        .select(
            *SQUAD_KEY,
            col("before.event").alias("previous_event"),
            _array_size(array_except("players", "before.players")).alias("players_in"),
            _array_size(array_except("before.players", "players")).alias("players_out"),
            _array_size(array_intersect(previous_bench, "starters")).alias("promoted"),
        )
    )


def changes_around(squads: DataFrame, changed: DataFrame) -> DataFrame:
    """Return :func:`squad_changes` for only the changed squads and their immediate successors."""
    changed_events = changed.groupBy(*MANAGER_KEY).agg(
        collect_set("event").alias("news")
    )
    season_changes = squad_changes(
        filter_affected_rows(squads, changed, MANAGER_KEY)
    ).join(changed_events, MANAGER_KEY)
    return season_changes.where(
        arrays_overlap("news", array("event", "previous_event"))
    ).drop("news")
