"""Data quality checks for inconsistencies between the raw tables and violations of the game rules."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from touchline.analytics.basics import deduplicate_scores
from touchline.analytics.players import select_positions
from touchline.analytics.squads import sum_starter_points
from touchline.functions.game import is_accepted, is_starter
from touchline.functions.numbers import or_zero
from touchline.operators.dedupe import count_distinct_rows
from touchline.operators.reshape import union_by_name
from touchline.operators.sizing import broadcast_if_small, repartition_if_small
from touchline.rules import (
    SQUAD_PARTITION_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    POSITION_QUOTAS,
    SQUAD_KEY,
    SQUAD_SIZE,
    STARTERS,
)

# Foreign key columns that reference a player or a manager, by table.
FOREIGN_KEY_COLUMNS = {
    "player_history": ["element"],
    "manager_picks": ["element", "entry"],
    "manager_history": ["entry"],
    "league_transactions": ["element_in", "element_out", "entry"],
    "draft_choices": ["element", "entry"],
}


def reconcile_scores(
    history: DataFrame, picks: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return rows whose reported score differs from the starters' points, or whose total differs from the running sum."""
    running_total = F.sum("points").over(
        Window.partitionBy(*MANAGER_KEY).orderBy("event")
    )
    lineup_differs = coalesce(col("lineup_points") != col("points"), lit(False))
    return (
        deduplicate_scores(history)
        .join(sum_starter_points(picks, matches), SQUAD_KEY, "left")
        .select(
            *SQUAD_KEY,
            "points",
            "lineup_points",
            "total_points",
            running_total.alias("running_points"),
        )
        .withColumn("lineup_differs", lineup_differs)
        .withColumn("total_differs", col("running_points") != col("total_points"))
        .where(col("lineup_differs") | col("total_differs"))
    )


def reconcile_players(elements: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each player's reported season total with the sum of their match points."""
    reported = elements.select(
        col("id").alias("element"), "id", col("total_points").alias("reported_points")
    )
    computed = matches.groupBy("element").agg(
        count("*").alias("matches"), F.sum("total_points").alias("match_points")
    )
    difference = col("reported_points") - col("match_points")
    status = (
        when(col("id").isNull(), "unlisted")
        .when(col("reported_points").isNull(), "no_total")
        .when(col("matches") == 0, "no_history")
        .when(difference != 0, "differs")
        .otherwise("ok")
    )
    joined = reported.join(computed, "element", "full").fillna(
        0, ["matches", "match_points"]
    )
    return joined.withColumns({"difference": difference, "status": status}).drop("id")


def find_scoreless_gameweeks(history: DataFrame, matches: DataFrame) -> DataFrame:
    """Find gameweeks in which a whole league scored 0: ``cancelled`` if no match was played, otherwise stale."""
    league_weeks = (
        deduplicate_scores(history)
        .groupBy(*LEAGUE_WEEK_KEY)
        .agg(
            count("*").alias("managers"),
            bool_and(col("points") == 0).alias("scoreless"),
        )
    )
    match_counts = broadcast_if_small(
        matches.groupBy("event").agg(count("*").alias("match_rows"))
    )
    match_rows = or_zero("match_rows")
    return (
        league_weeks.where("scoreless")
        .join(match_counts, "event", "left")
        .select(
            *LEAGUE_WEEK_KEY,
            "managers",
            match_rows.alias("match_rows"),
            (match_rows == 0).alias("cancelled"),
        )
    )


def faulty_squads(picks: DataFrame, players: DataFrame) -> DataFrame:
    """Return squads with duplicate rows or players, missing or invalid slots, unknown players or an invalid formation."""
    known_players = select_positions(players).where(
        col("position").isin(list(POSITION_QUOTAS))
    )
    squads = (
        repartition_if_small(
            picks.select(*SQUAD_KEY, "slot", "element"), SQUAD_PARTITION_KEY
        )
        .join(broadcast_if_small(known_players), "element", "left")
        .groupBy(*SQUAD_PARTITION_KEY)
        .agg(
            count("*").alias("rows"),
            collect_set(struct("slot", "element", "position")).alias("held"),
        )
        .withColumn(
            "side", F.filter("held", lambda pick: is_starter(pick["slot"]))["position"]
        )
    )

    def count_starters(position: str) -> Column:
        return size("side") - size(array_remove("side", position))

    pick_count = size("held").cast("bigint")
    is_full_lineup = (size("side") == STARTERS) & (
        size(array_compact("side")) == STARTERS
    )
    within_quotas = [
        count_starters(position).between(*quota)
        for position, quota in POSITION_QUOTAS.items()
    ]
    check_results = squads.select(
        *SQUAD_KEY,
        pick_count.alias("picks"),
        (col("rows") - pick_count).alias("repeated_rows"),
        (pick_count - size(array_compact("held.position"))).alias("unknown_players"),
        (sort_array("held.slot") != sequence(lit(1), lit(SQUAD_SIZE))).alias(
            "bad_slots"
        ),
        (size(array_distinct("held.element")) < pick_count).alias("repeated_player"),
        (~reduce(and_, within_quotas, is_full_lineup)).alias("bad_formation"),
    )
    return check_results.where(
        "repeated_rows > 0 OR unknown_players > 0 OR bad_slots OR repeated_player OR bad_formation"
    )


def flag_quarantined_picks(picks: DataFrame, invalid_squads: DataFrame) -> DataFrame:
    """Add a ``status`` to every pick: ``quarantine`` if its squad is in ``invalid_squads``, otherwise ``clean``."""
    flagged = invalid_squads.select(*SQUAD_KEY, lit("quarantine").alias("status"))
    return picks.join(flagged, SQUAD_KEY, "left").fillna({"status": "clean"})


def find_orphan_keys(
    tables: Mapping[str, DataFrame], elements: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count rows per orphaned player or manager key in ``tables``, which is keyed like ``FOREIGN_KEY_COLUMNS``.

    The player table is small, so known players are filtered out at the scan. The manager table is
    large, so rows are aggregated first and only the counts are joined to it.
    """
    players = broadcast_if_small(elements.select(col("id").alias("missing_id")))
    managers = entries.select(
        "league_id", col("entry_id").alias("missing_id"), lit(True).alias("is_manager")
    )

    def select_candidates(name: str, column: str) -> DataFrame:
        table = tables[name]
        # A pick is identified by its squad and slot, and every other row by its id.
        squad_columns = [
            key if key in table.columns else lit(None).cast("bigint").alias(key)
            for key in SQUAD_KEY
        ]
        foreign_keys = table.select(
            lit(f"{name}.{column}").alias("source_column"),
            lit(column == "entry").alias("is_manager"),
            col(column).alias("missing_id"),
            *squad_columns,
            col("slot" if name == "manager_picks" else "id").alias("row"),
        )
        return (
            foreign_keys
            if column == "entry"
            else foreign_keys.join(players, "missing_id", "left_anti")
        )

    candidates = union_by_name(
        select_candidates(name, column)
        for name in tables
        for column in FOREIGN_KEY_COLUMNS[name]
    )
    counts = count_distinct_rows(
        candidates,
        ["source_column", *managers.columns],
        ["entry", "event", "row"],
        "row_count",
    )
    orphans = counts.dropna(subset="missing_id").join(
        managers, managers.columns, "left_anti"
    )
    return orphans.select("source_column", "league_id", "missing_id", "row_count")


def reconcile_squads(
    choices: DataFrame, transactions: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compare recorded squads with the draft plus accepted transfers to detect trades and missing rows.

    Whether a manager owns a player depends only on the last transfer involving that player, so
    no sequential replay is needed. Transfers reduce to at most one change per player and gameweek.
    """
    unpivoted = stack(lit(2), "element_in", lit(True), "element_out", lit(False)).alias(
        "element", "joins"
    )
    transfers = transactions.where(is_accepted()).select(
        *MANAGER_KEY, col("event").alias("since"), "id", unpivoted
    )
    # A draft choice has a null gameweek, so it sorts before every transfer.
    drafted = choices.dropna(subset="element").select(
        *MANAGER_KEY, "element", "id", lit(True).alias("joins")
    )
    last_in_id, last_out_id = (
        F.max(when(col("joins") == is_incoming, col("id")))
        for is_incoming in (True, False)
    )
    ownership_intervals = (
        union_by_name([transfers, drafted])
        .groupBy(*MANAGER_KEY, "element", "since")
        .agg((last_out_id.isNull() | (last_in_id >= last_out_id)).alias("holds"))
        .repartition(*MANAGER_KEY)
        .withColumn(
            "until",
            lead("since").over(
                Window.partitionBy(*MANAGER_KEY, "element").orderBy("since")
            ),
        )
        .where("holds")
        .groupBy(*MANAGER_KEY)
        .agg(collect_list(struct("element", "since", "until")).alias("stays"))
    )

    def covers_gameweek(interval: Column) -> Column:
        has_started = interval["since"].isNull() | (interval["since"] <= col("event"))
        return has_started & (
            interval["until"].isNull() | (col("event") < interval["until"])
        )

    squads = (
        repartition_if_small(picks.select(*SQUAD_KEY, "element"), MANAGER_KEY)
        .groupBy(*SQUAD_KEY)
        .agg(collect_set("element").alias("picked"))
        .join(ownership_intervals, MANAGER_KEY, "left")
        .withColumn(
            "expected", coalesce(F.filter("stays", covers_gameweek)["element"], array())
        )
    )
    differences = create_map(
        lit("unexpected"),
        array_except("picked", "expected"),
        lit("missing"),
        array_except("expected", "picked"),
    )
    mismatches = squads.select(
        *SQUAD_KEY, explode(differences).alias("problem", "elements")
    )
    return mismatches.select(
        *SQUAD_KEY, explode("elements").alias("element"), "problem"
    )
