"""The game's rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from touchline.rules import ACCEPTED, STARTERS, WAIVER


def is_starter(slot: Column | str = "slot") -> Column:
    """Return whether a squad slot is in the starting lineup, or null if the slot is null."""
    return (col(slot) if isinstance(slot, str) else slot) <= STARTERS


def bench_label(slot: Column | str = "slot") -> Column:
    """Return the chart label for a benched player, or null otherwise."""
    return when(~is_starter(slot), "Sub")


def is_accepted() -> Column:
    """Return whether a transaction was accepted, or null if it is pending."""
    return col("result") == ACCEPTED


def is_waiver() -> Column:
    return col("kind") == WAIVER
