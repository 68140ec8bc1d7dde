"""Row-level views of the raw tables and documents for exploration and ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    map_filter,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from touchline.analytics.basics import (
    deduplicate_picks,
    deduplicate_scores,
    deduplicate_transactions,
    join_lookup,
    members,
)
from touchline.analytics.managers import measure_gameweeks
from touchline.analytics.ownership import match_picks
from touchline.analytics.players import annotate_players
from touchline.analytics.transfers import (
    SWAP_COLUMNS,
    count_weekly_transfers,
    with_player_names,
)
from touchline.functions.arrays import comma_joined
from touchline.functions.game import bench_label, is_accepted, is_starter, is_waiver
from touchline.functions.json_text import json_items
from touchline.functions.text import decode
from touchline.ingest import extracts
from touchline.operators.reshape import get_max_literal, union_by_name, with_zero_period
from touchline.plans.managers import build_summary_inputs
from touchline.rules import MANAGER_KEY, PLAYER_WEEK_KEY, RESULT_NAMES, SQUAD_KEY
from touchline.sources import documents
from touchline.sources.documents import FILE_KEY, DocumentKind
from touchline.sources.landing import read_landed_files
from touchline.sources.schemas import BIGINT, CAPTAINCY_COLUMNS, as_struct
from touchline.sources.tables import Tables


def draft_board(spark: SparkSession, source: str) -> DataFrame:
    """Return the manager and player for each draft pick."""
    choices = Tables(spark, source).draft_choices
    return choices.select(
        "league_id", "overall_pick", "round", "entry", "element", "was_auto"
    )


def choices_with_clubs(spark: SparkSession, source: str) -> DataFrame:
    """Enrich draft picks with the player's club and position, null where unknown."""
    tables = Tables(spark, source)
    players = annotate_players(tables.elements, tables.teams, tables.element_types)
    choices = tables.draft_choices.select("id", *MANAGER_KEY, "element")
    return join_lookup(
        choices, "element", players, team_name="team_name", position="position"
    )


def member_names(spark: SparkSession, source: str) -> DataFrame:
    """Return league members with columns renamed to match the reports."""
    return Tables(spark, source).league_entries.withColumnsRenamed(
        {"entry_id": "entry", "short_name": "manager"}
    )


def idle_managers(spark: SparkSession, source: str) -> DataFrame:
    """Return league members with no transactions."""
    tables = Tables(spark, source)
    active_managers = tables.league_transactions.select(*MANAGER_KEY).distinct()
    return members(tables.league_entries).join(
        active_managers, MANAGER_KEY, "left_anti"
    )


def picks_without_captaincy(spark: SparkSession, source: str) -> DataFrame:
    """Return raw picks without the captaincy columns, which a draft game does not use."""
    return Tables(spark, source).manager_picks.drop(*CAPTAINCY_COLUMNS)


def flagged_starters(spark: SparkSession, source: str) -> DataFrame:
    """Return raw picks with a ``started`` flag."""
    return Tables(spark, source).manager_picks.select(
        *SQUAD_KEY, "slot", "element", is_starter().alias("started")
    )


def labelled_bench(spark: SparkSession, source: str) -> DataFrame:
    """Return raw picks with the chart label for benched players."""
    picks = Tables(spark, source).manager_picks
    return picks.select(
        *SQUAD_KEY, "slot", "element", bench_label().alias("bench_label")
    )


def latest_squads(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplicated picks for the latest gameweek."""
    picks = Tables(spark, source).manager_picks
    return deduplicate_picks(
        picks.where(col("event") == get_max_literal(picks, "event"))
    )


def picked_matches(spark: SparkSession, source: str) -> DataFrame:
    """Left join matches to picks on player and gameweek, keeping matches with no picks."""
    tables = Tables(spark, source)
    matches = tables.player_history.select(
        col("id").alias("history_id"), *PLAYER_WEEK_KEY, "total_points"
    )
    return match_picks(matches, tables.manager_picks)


def unsuccessful_waivers(spark: SparkSession, source: str) -> DataFrame:
    """Return waiver claims that were not accepted, including pending claims."""
    unsuccessful = Tables(spark, source).league_transactions.where(
        is_waiver() & ~is_accepted().eqNullSafe(True)
    )
    return deduplicate_transactions(unsuccessful, *SQUAD_KEY, *SWAP_COLUMNS, "result")


def completed_swaps(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per transaction, with all columns except ``id`` set to null unless it was accepted."""
    detail_columns = [*SQUAD_KEY, *SWAP_COLUMNS, "kind"]
    deduplicated = deduplicate_transactions(
        Tables(spark, source).league_transactions, *detail_columns, "result"
    )
    return deduplicated.select(
        "id", *[when(is_accepted(), col(name)).alias(name) for name in detail_columns]
    )


def named_swaps(spark: SparkSession, source: str) -> DataFrame:
    """Add incoming and outgoing player names to all transactions, including those of former members."""
    tables = Tables(spark, source)
    return with_player_names(
        deduplicate_transactions(tables.league_transactions, *SQUAD_KEY, *SWAP_COLUMNS),
        tables.elements,
    )


def transaction_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Map each transaction's result code to an ``outcome`` label; null if pending or the code is unknown."""
    deduplicated = deduplicate_transactions(
        Tables(spark, source).league_transactions, *SQUAD_KEY, "result"
    )
    return deduplicated.withColumn("outcome", decode(col("result"), RESULT_NAMES))


def acquisitions(spark: SparkSession, source: str) -> DataFrame:
    """Union draft picks and accepted transfers, with ``route`` set to ``draft`` or ``transfer``."""
    tables = Tables(spark, source)
    accepted = deduplicate_transactions(
        tables.league_transactions.where(is_accepted()), *SQUAD_KEY, "element_in"
    )
    dfs_by_route = {
        "transfer": accepted.withColumnRenamed("element_in", "element"),
        "draft": tables.draft_choices.select("id", *MANAGER_KEY, "element").dropna(
            subset="element"
        ),
    }
    return union_by_name(
        df.withColumn("route", lit(route)) for route, df in dfs_by_route.items()
    )


def reported_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return raw scores with the source-reported rank, transfer and bench fields, filling nulls with 0."""
    return Tables(spark, source).manager_history.drop("fetched_at").fillna(0)


def scores_with_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Left join scores to gameweek transfer counts, which are null if the manager had no transactions."""
    tables = Tables(spark, source)
    counts = count_weekly_transfers(tables.league_transactions)
    return deduplicate_scores(tables.manager_history).join(counts, SQUAD_KEY, "left")


def scores_from_zero(spark: SparkSession, source: str) -> DataFrame:
    """Add a zero-filled gameweek 0 to each manager's scores so that all chart lines start at the origin."""
    return with_zero_period(
        deduplicate_scores(Tables(spark, source).manager_history), MANAGER_KEY
    )


def whole_squad_points(spark: SparkSession, source: str) -> DataFrame:
    """Return gameweek scores including bench points; null if no bench player had a match."""
    metrics = measure_gameweeks(build_summary_inputs(Tables(spark, source)))
    return metrics.select(
        *SQUAD_KEY, "gw_points", "points_on_bench", "points_inc_bench"
    )


def bench_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Return the ratio of bench points to points scored; null if the score is 0 or no bench player had a match."""
    metrics = measure_gameweeks(build_summary_inputs(Tables(spark, source)))
    return metrics.select(
        *SQUAD_KEY, col("bench_points_div_total_points").alias("bench_ratio")
    )


def _read_current_documents(
    spark: SparkSession, source: str, kind: DocumentKind
) -> DataFrame:
    return documents.current_documents(read_landed_files(spark, source, [kind]), kind)


def league_names(spark: SparkSession, source: str) -> DataFrame:
    """Extract the name and first gameweek of each league or division from its details document."""
    return _read_current_documents(spark, source, documents.LEAGUE_DETAILS).select(
        *FILE_KEY,
        get_json_object("body", "$.league.name").alias("league_name"),
        get_json_object("body", "$.league.start_event")
        .try_cast("int")
        .alias("start_event"),
    )


def league_rosters(spark: SparkSession, source: str) -> DataFrame:
    """Extract each details document's entry IDs as a comma-separated string, preserving their order."""
    entries = json_items(col("body"), "league_entries", as_struct({"entry_id": BIGINT}))
    entry_ids = comma_joined(entries["entry_id"])
    return _read_current_documents(spark, source, documents.LEAGUE_DETAILS).select(
        *FILE_KEY, entry_ids.alias("entries")
    )


def manager_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each manager's profile as JSON, including fields not in the schema but excluding ``league_set``."""
    fields = try_variant_get(try_parse_json("body"), "$.entry", "map<string, variant>")
    profile = to_json(map_filter(fields, lambda name, _: name != "league_set"))
    return _read_current_documents(spark, source, documents.MANAGER_HISTORY).select(
        *MANAGER_KEY, profile.alias("profile")
    )


def substitution_order(spark: SparkSession, source: str) -> DataFrame:
    """Extract automatic substitutions and their sequence numbers from the documents without writing output."""
    extract = extracts.AUTO_SUBS
    return extract.rows(_read_current_documents(spark, source, extract.kind)).select(
        *SQUAD_KEY, "seq_per_wk_per_manager", *SWAP_COLUMNS
    )
