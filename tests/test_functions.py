"""Edge-case tests for column expressions."""

from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sort_array, unix_micros

from touchline.functions.arrays import (
    comma_joined,
    select_top_with_quotas,
    array_distinct_by,
)
from touchline.functions.numbers import round_half_even, truncate
from touchline.functions.text import column, decode, parse_utc_timestamp
from touchline.rules import Quota


def evaluate(session, values: list, dtype: str, column_fn) -> list:
    df = session.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_rounding_matches_numpy_on_all_small_fractions(spark):
    fractions = [
        numerator / denominator
        for denominator in range(1, 201)
        for numerator in range(denominator + 1)
    ]
    assert (
        evaluate(spark, fractions, "double", round_half_even)
        == np.round(fractions, 2).tolist()
    )


def test_truncate_rounds_toward_zero(spark):
    assert evaluate(spark, [-1.9, -0.5, None, 0.99, 2.0], "double", truncate) == [
        -1,
        0,
        0,
        0,
        2,
    ]


def test_decode_requires_exact_match(spark):
    assert evaluate(
        spark, ["a", "A", None], "string", lambda code: decode(code, {"a": "yes"})
    ) == ["yes", None, None]


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    invalid_values = [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00Z",
        "2025-02-30T00:00:00Z",
        "2025-03-09T24:00:00Z",
        None,
    ]
    micros = evaluate(
        session,
        ["2025-03-09T02:30:00.5Z", *invalid_values],
        "string",
        lambda t: unix_micros(parse_utc_timestamp(t)),
    )
    assert micros == [
        datetime(2025, 3, 9, 2, 30, 0, 500_000, UTC).timestamp() * 1e6
    ] + [None] * len(invalid_values)


def test_column_escapes_special_characters(spark):
    assert spark.range(1).toDF("a.`b").select(column("a.`b")).first()[0] == 0


def test_comma_joined_skips_nulls(spark):
    assert evaluate(spark, [[3, None, -1], []], "array<bigint>", comma_joined) == [
        "3,-1",
        "",
    ]


def test_array_distinct_by_keeps_first_record_per_key(spark):
    records = [[(1, 5), (1, 6), (2, 4)], []]
    deduplicated = evaluate(
        spark,
        records,
        "array<struct<k: int, v: int>>",
        lambda items: array_distinct_by(items, "k")["v"],
    )
    assert deduplicated == [[5, 4], []]


def test_quota_minimums_take_priority_over_rank(spark):
    quotas = {"a": Quota(0, 2), "b": Quota(1, 3)}
    candidates = {"a": lit([1, 2, 3]), "b": lit([7, 8, 9])}
    selections = [
        sort_array(select_top_with_quotas(candidates, quotas, size))
        for size in (1, 2, 4, 9)
    ]
    assert list(spark.range(1).select(*selections).first()) == [
        [7],
        [1, 7],
        [1, 2, 7, 8],
        [1, 2, 7, 8, 9],
    ]
    with pytest.raises(ValueError, match="do not fit"):
        select_top_with_quotas(candidates, quotas, 0)
