"""Waiver claim and free-agent transfer analytics: activity, success rates and points impact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    min_by,
    sequence,
    try_divide,
    when,
)

from touchline.analytics.basics import (
    deduplicate_transactions,
    join_lookup,
    members,
    sum_weekly_points,
)
from touchline.functions.game import is_accepted, is_waiver
from touchline.functions.numbers import or_zero, round_half_even
from touchline.functions.text import column
from touchline.operators.joins import join_summary
from touchline.operators.reshape import counts_by_code, fill_grid
from touchline.operators.sequences import with_row_number
from touchline.operators.sizing import broadcast_if_small
from touchline.operators.statistics import all_subsets, expand_grouping_sets
from touchline.rules import (
    IN_UNAVAILABLE,
    LEAGUE_KEY,
    LEAGUE_WEEK_KEY,
    MANAGER_KEY,
    RESULT_NAMES,
    SQUAD_KEY,
)
from touchline.sources.schemas import PROVENANCE_COLUMNS

SWAP_COLUMNS = ["element_in", "element_out"]
REGRET_GAMEWEEKS = 4


def transfer_count_exprs() -> list[Column]:
    """Return aggregates counting attempted and successful transfers, excluding pending ones (null result)."""
    return [
        count("result").alias("attempted_transfers"),
        count_if(is_accepted()).alias("successful_transfers"),
    ]


def count_weekly_transfers(transactions: DataFrame) -> DataFrame:
    """Count attempted and successful transfers for each manager and gameweek with a transaction."""
    return (
        deduplicate_transactions(transactions, *SQUAD_KEY, "result")
        .groupBy(*SQUAD_KEY)
        .agg(*transfer_count_exprs())
    )


def with_player_names(transactions: DataFrame, elements: DataFrame) -> DataFrame:
    with_player_in = join_lookup(
        transactions, "element_in", elements, player_in="web_name"
    )
    return join_lookup(with_player_in, "element_out", elements, player_out="web_name")


def enrich_transfers(
    transactions: DataFrame, entries: DataFrame, elements: DataFrame
) -> DataFrame:
    """Deduplicate league members' transactions and add ``manager``, ``player_in`` and ``player_out``.

    Extra columns are preserved, taking the maximum value where duplicates differ.
    """
    dedup_cols = [
        "id",
        *SQUAD_KEY,
        *SWAP_COLUMNS,
        "kind",
        "result",
        "priority",
        "added",
    ]
    extra_aggs = [
        F.max(column(name)).alias(name)
        for name in transactions.columns
        if name not in (*dedup_cols, *PROVENANCE_COLUMNS)
    ]
    deduplicated = (
        transactions.groupBy(*dedup_cols).agg(*extra_aggs)
        if extra_aggs
        else transactions.select(*dedup_cols).distinct()
    )
    return with_player_names(
        join_summary(deduplicated, members(entries), MANAGER_KEY, "inner"), elements
    )


def compute_success_rates(
    transactions: DataFrame, entries: DataFrame, keep_zero: bool = False
) -> DataFrame:
    """Compute league members' transfer counts and success rates by gameweek, by manager and by both.

    Groups with no successful transfers are excluded unless ``keep_zero`` is set.
    """
    count_cols = ["attempted_transfers", "successful_transfers"]
    weekly_counts = count_weekly_transfers(transactions).join(
        members(entries), MANAGER_KEY
    )
    totals = (
        expand_grouping_sets(weekly_counts, all_subsets(["entry", "event"]))
        .groupBy(
            "level",
            *SQUAD_KEY,
            when(col("entry").isNotNull(), col("manager")).alias("manager"),
        )
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn(
            "successful_proportion",
            try_divide("successful_transfers", "attempted_transfers"),
        )
    )
    return totals if keep_zero else totals.where(col("successful_transfers") > 0)


def summarize_waivers(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize waiver outcomes per active manager for each gameweek in which their league had a transaction.

    ``rejected_ratio`` excludes claims that failed only because the outgoing player was no longer available.
    """
    outcome = when(is_waiver() & col("added").isNotNull(), col("result"))
    outcome_counts = (
        deduplicate_transactions(
            transactions.withColumn("outcome", outcome), *SQUAD_KEY, "outcome"
        )
        .groupBy(*SQUAD_KEY)
        .agg(*counts_by_code(col("outcome"), RESULT_NAMES))
        .join(members(entries), MANAGER_KEY)
    )
    grid = fill_grid(
        outcome_counts, LEAGUE_KEY, ["entry", "manager"], "event", sized_by=transactions
    )
    accepted = col("accepted")
    outbid = col("in_unavailable")
    failed = outbid + col("out_unavailable")
    return grid.select(
        *SQUAD_KEY,
        "manager",
        *RESULT_NAMES.values(),
        failed.alias("failed"),
        round_half_even(or_zero(try_divide(accepted, accepted + failed))).alias(
            "accepted_ratio"
        ),
        round_half_even(or_zero(try_divide(outbid, accepted + outbid))).alias(
            "rejected_ratio"
        ),
    )


def find_contested_claims(transactions: DataFrame, matches: DataFrame) -> DataFrame:
    """Find players claimed by multiple managers in a league and gameweek, with the outcome and points scored."""
    group_cols = [*LEAGUE_WEEK_KEY, "element_in"]
    claimants = (
        deduplicate_transactions(
            transactions.where(is_waiver()), *group_cols, "entry", "result"
        )
        .groupBy(*group_cols, "entry")
        .agg(
            count("*").alias("claims"),
            F.min(when(is_accepted(), col("id"))).alias("winning_claim"),
            bool_or(col("result") == IN_UNAVAILABLE).alias("outbid"),
        )
    )
    claims_by_player = claimants.groupBy(*group_cols).agg(
        F.sum("claims").alias("claims"),
        count("*").alias("claimants"),
        min_by("entry", "winning_claim").alias("winner"),
        count_if(col("outbid") & col("winning_claim").isNull()).alias("beaten"),
    )
    points = sum_weekly_points(matches).withColumnRenamed("element", "element_in")
    contested = claims_by_player.where(col("claimants") > 1).join(
        points, ["element_in", "event"], "left"
    )
    return contested.select(
        *claims_by_player.columns, or_zero("points").alias("points")
    )


def compute_transfer_regret(
    transactions: DataFrame, matches: DataFrame, gameweeks: int = REGRET_GAMEWEEKS
) -> DataFrame:
    """Compare both players' points for each accepted transfer over ``gameweeks``, starting with its gameweek.

    ``regret_rank`` 1 is the league's worst transfer by net points. Look-ahead totals are pre-aggregated
    per player and starting gameweek, which allows an equi-join instead of a range join.
    """
    start_gameweek = explode(sequence(col("event") - (gameweeks - 1), "event"))
    lookahead_points = broadcast_if_small(
        matches.select("element", start_gameweek.alias("event"), "total_points")
        .groupBy("element", "event")
        .agg(F.sum("total_points"), F.max("total_points"))
    )
    incoming_stats = lookahead_points.toDF(
        "element_in", "event", "points_in", "best_match"
    )
    outgoing_stats = lookahead_points.toDF(
        "element_out", "event", "points_out", "best_missed_match"
    )
    accepted = transactions.where(is_accepted())
    transfers = deduplicate_transactions(accepted, *SQUAD_KEY, *SWAP_COLUMNS)
    points_in = or_zero("points_in")
    points_out = or_zero("points_out")
    with_regret = (
        transfers.join(incoming_stats, ["element_in", "event"], "left")
        .join(outgoing_stats, ["element_out", "event"], "left")
        .select(
            *transfers.columns,
            points_in.alias("points_in"),
            points_out.alias("points_out"),
            (points_out - points_in).alias("regret"),
            "best_missed_match",
        )
    )
    return with_row_number(
        with_regret,
        LEAGUE_KEY,
        [desc("regret"), "id"],
        "regret_rank",
        sized_by=accepted,
    )
