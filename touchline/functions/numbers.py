"""Numeric column expressions with explicit null handling and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for groups with no non-null values."""
    return or_zero(F.sum(value))


def truncate(value: Column | str) -> Column:
    """Truncate a number toward zero, treating null as 0."""
    return or_zero(value).cast("bigint")


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round the scaled floating-point value half to even, matching NumPy: 1/8 gives 0.12 and 23/40 gives 0.57.

    Spark's ``bround`` rounds the decimal representation instead and would give 0.58 for the latter.
    """
    scale = 10**places
    return rint(value * scale) / scale
