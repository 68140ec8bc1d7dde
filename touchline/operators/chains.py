"""Traversal of time-ordered replacement chains of any length."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.operators.reshape import union_by_name
from touchline.operators.sequences import number_across_tasks
from touchline.operators.sizing import dispatch_by_group_size
from touchline.runtime import materialize

# A sequential scan is O(starts * steps), so it is limited to groups this many times smaller than a task could sort.
_SCAN_ROW_WEIGHT = 50


def follow_chains(
    starts: DataFrame, steps: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Follow each chain to its end by repeatedly taking the earliest later step from the current node.

    ``starts`` has a unique ``chain_id`` and the ``first`` node. ``steps`` has ``source``, ``target``
    and a ``time`` that only duplicate steps share. Chains stay inside their ``within`` group
    and may share steps. Returns the starts with ``hops``, the ``last`` node, and the ``time`` of
    the last step, which is null if none was taken.
    """
    return dispatch_by_group_size(
        union_by_name([starts, steps]),
        within,
        small=partial(_follow_by_sequential_scan, within=within),
        large=partial(_follow_by_pointer_jumping, within=within),
        row_weight=_SCAN_ROW_WEIGHT,
    )


def _build_chain_state(hops: Column, last_node: Column, time: Column) -> Column:
    return struct(hops.alias("hops"), last_node.alias("last"), time.alias("time"))


def _follow_by_sequential_scan(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Scan each group's steps in time order, once per chain."""
    is_start = col("chain_id").isNotNull()
    groups = rows.groupBy(*within).agg(
        collect_list(when(is_start, struct("chain_id", "first"))).alias("starts"),
        sort_array(
            collect_set(when(~is_start, struct("time", "source", "target")))
        ).alias("steps"),
    )

    def apply_step(state: Column, step: Column) -> Column:
        next_state = _build_chain_state(state["hops"] + 1, step["target"], step["time"])
        return when(step["source"] == state["last"], next_state).otherwise(state)

    initial_state = _build_chain_state(
        lit(0), col("first"), lit(None).cast(rows.schema["time"].dataType)
    )
    chains = groups.select(*within, "steps", inline("starts"))
    resolved = chains.withColumn("end", aggregate("steps", initial_state, apply_step))
    return resolved.select(*within, "chain_id", "first", "end.*")


def _follow_by_pointer_jumping(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Link every start and step to its successor, then apply pointer jumping until all chains are resolved."""
    links = _link_to_next(rows.distinct(), within)
    while not links.where(col("next").isNotNull()).isEmpty():
        successors = links.where(col("chain_id").isNull()).select(
            col("id").alias("next"),
            struct("next", "hops", "last", "time").alias("onward"),
        )
        updates = {name: col(f"onward.{name}") for name in ("next", "last", "time")}
        advanced = links.join(successors, "next").withColumns(
            {**updates, "hops": expr("hops + onward.hops")}
        )
        links = materialize(
            union_by_name([links.where(col("next").isNull()), advanced.drop("onward")])
        )
    return links.where(col("chain_id").isNotNull()).select(
        *within, "chain_id", "first", "hops", "last", "time"
    )


def _link_to_next(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Link each arrival to its node's next departure by row number, so a hot node can span several tasks.

    An arrival that comes after ``n`` departures is followed by departure ``n + 1``. Starts have a null
    time and sort first, and a self-loop's departure sorts before its arrival.
    """
    node_key = [*within, "node"]
    step_id = struct(*within, "time")
    departures = rows.where(col("chain_id").isNull()).select(
        *within, col("source").alias("node"), "time", lit(False).alias("arrives")
    )
    arrivals = rows.withColumns(
        {"node": coalesce("target", "first"), "arrives": lit(True)}
    )
    moves = number_across_tasks(
        union_by_name([arrivals, departures]),
        node_key,
        ["time", "arrives", "chain_id"],
        "move",
    )
    arrivals = number_across_tasks(
        moves.where("arrives"), node_key, ["move"], "arrival"
    )
    numbered_departures = number_across_tasks(
        departures, node_key, ["time"], "exit"
    ).select(*node_key, "exit", step_id.alias("next"))
    keyed_arrivals = arrivals.withColumn("exit", col("move") - col("arrival") + 1)
    links = keyed_arrivals.join(
        numbered_departures, [*node_key, "exit"], "left"
    ).select(
        *within,
        "chain_id",
        "first",
        step_id.alias("id"),
        "next",
        col("chain_id").isNull().cast("int").alias("hops"),
        col("node").alias("last"),
        "time",
    )
    return materialize(links)
