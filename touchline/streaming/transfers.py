"""Transfer counts, waiver demand, sessions and signing usage from a stream of transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    lag,
    struct,
    try_divide,
    unix_micros,
    when,
    window,
)

from touchline.analytics.basics import members
from touchline.analytics.transfers import transfer_count_exprs
from touchline.functions.game import is_accepted, is_starter, is_waiver
from touchline.functions.text import parse_utc_timestamp
from touchline.operators.reshape import union_by_name
from touchline.rules import MANAGER_KEY, SQUAD_KEY
from touchline.runtime import materialize
from touchline.streaming.dedupe import deduplicate_by_id

SESSION_GAP = timedelta(minutes=30)


def _deduplicate_timestamped_transactions(
    transactions: DataFrame, *columns: str
) -> DataFrame:
    """Parse ``added`` into ``asked``, drop rows without a valid timestamp and deduplicate by ``id``."""
    timestamped = transactions.select(
        "id", *columns, parse_utc_timestamp(col("added")).alias("asked")
    )
    return deduplicate_by_id(timestamped.dropna(subset="asked"))


def running_transfer_counts(transactions: DataFrame, entries: DataFrame) -> DataFrame:
    """Stream attempted, successful and pending transfer counts for the managers in ``entries``, keyed by manager."""
    counts = (
        deduplicate_by_id(transactions.select("id", *MANAGER_KEY, "result"))
        .groupBy(*MANAGER_KEY)
        .agg(
            *transfer_count_exprs(),
            count_if(col("result").isNull()).alias("pending_transfers"),
        )
    )
    success_rate = try_divide("successful_transfers", "attempted_transfers")
    return (
        materialize(members(entries))
        .join(counts, MANAGER_KEY)
        .withColumn("successful_proportion", success_rate)
    )


def waiver_demand(
    transactions: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Stream waiver claim counts over sliding windows, keyed by window start and player."""
    return (
        _deduplicate_timestamped_transactions(
            transactions.where(is_waiver()), "element_in", "priority", "result"
        )
        .groupBy(
            window("asked", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
            "element_in",
        )
        .agg(
            count("*").alias("claims"),
            count_if(col("priority") == 1).alias("first_choices"),
            count_if(is_accepted()).alias("accepted"),
        )
    )


def deduplicate_requests(transactions: DataFrame) -> DataFrame:
    """Emit each request with a valid timestamp once, in the first micro-batch that contains its ``id``."""
    return _deduplicate_timestamped_transactions(transactions, *MANAGER_KEY, "result")


def aggregate_request_windows(
    requests: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate the persisted :func:`deduplicate_requests` output per manager in tumbling windows of length ``gap``.

    All requests in a window (``frame``) belong to the same session. The sessionization task therefore
    receives at most one row per manager and window, regardless of the number of requests.
    """
    window_start = window("asked", f"{gap // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
    return requests.groupBy(*MANAGER_KEY, window_start.alias("frame")).agg(
        F.min("asked").alias("first_asked"),
        F.max("asked").alias("last_asked"),
        count("*").alias("requests"),
        count_if(is_accepted()).alias("accepted"),
    )


def sessionize(request_windows: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge :func:`aggregate_request_windows` output into sessions, split on inactivity longer than ``gap``."""
    window_spec = Window.partitionBy(*MANAGER_KEY).orderBy("frame")
    idle_micros = unix_micros("first_asked") - unix_micros(
        lag("last_asked").over(window_spec)
    )
    return (
        request_windows.withColumn(
            "opens", idle_micros > gap // timedelta(microseconds=1)
        )
        .withColumn("session", count_if("opens").over(window_spec))
        .groupBy(*MANAGER_KEY, "session")
        .agg(
            F.min("first_asked").alias("session_start"),
            F.max("last_asked").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("accepted").alias("accepted"),
        )
        .drop("session")
    )


def signings_and_squads(transactions: DataFrame, picks: DataFrame) -> DataFrame:
    """Stream accepted transfers and squads (null ``id``), keyed by squad and ``id``.

    A stream-stream outer join requires a watermark, which would drop late picks. Instead, both streams are
    unioned in one query, so either can arrive first. Each squad uses one state row rather than fifteen.
    """
    signings = transactions.where(is_accepted()).select(*SQUAD_KEY, "id", "element_in")
    squad_picks = picks.select(*SQUAD_KEY, struct("slot", "element").alias("pick"))
    return (
        union_by_name([signings, squad_picks])
        .groupBy(*SQUAD_KEY, "id")
        .agg(
            F.max("element_in").alias("element_in"), collect_set("pick").alias("picks")
        )
    )


def signing_usage(sides: DataFrame) -> DataFrame:
    """Classify each signing as started, benched or absent in the gameweek of the transfer.

    ``sides`` is the persisted :func:`signings_and_squads` output.
    """
    signings = sides.where(col("id").isNotNull()).drop("picks")
    squads = sides.where(col("id").isNull()).select(*SQUAD_KEY, "picks")
    slot = array_min(
        F.filter("picks", lambda pick: pick["element"] == col("element_in"))["slot"]
    )
    usage = (
        when(col("slot").isNull(), "absent")
        .when(is_starter(), "started")
        .otherwise("benched")
    )
    joined = signings.join(squads, SQUAD_KEY, "left").select(
        "id", *SQUAD_KEY, "element_in", slot.alias("slot")
    )
    return joined.withColumn("usage", usage)
