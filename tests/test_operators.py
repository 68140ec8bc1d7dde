"""Test the generic operators against pandas, NumPy or brute force, under each large-group strategy."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, signum

from tests.support.compare import collect_sorted_rows
from touchline.operators import sizing
from touchline.operators.chains import follow_chains
from touchline.operators.changes import detect_changed_rows
from touchline.operators.cooccurrence import frequent_pairs
from touchline.operators.dedupe import (
    count_distinct_rows,
    deduplicate_within_groups,
    top_per_group,
)
from touchline.operators.histogram import histogram
from touchline.operators.pagerank import page_rank
from touchline.operators.ranking import (
    Rank,
    Total,
    with_group_columns,
    with_overall_ranks,
)
from touchline.operators.reshape import fill_grid, pivot_values, with_zero_period
from touchline.operators.sequences import with_previous, with_row_number
from touchline.operators.statistics import (
    STATISTICS,
    describe,
    describe_single_rows,
    describe_subsets,
    sum_subsets,
)
from touchline.runtime import materialize


def make_skewed_df(session, num_rows: int = 120):
    """Build a DataFrame with a dominant group, a null-key group and tiny groups, with many ties and some nulls."""
    rng = random.Random(5)
    data = [
        (
            i,
            rng.choice([1, 1, 1, 1, None]),
            rng.choice([1, 2, None]),
            rng.choice([None, -2, 0, 0, 3, 7, 8]),
        )
        for i in range(num_rows)
    ]
    data += [
        (num_rows, 2, 1, 5),
        (num_rows + 1, 2, 1, None),
        (num_rows + 2, 3, 1, None),
    ]
    return session.createDataFrame(data, "id bigint, g int, week int, v int")


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("id").sort_index().astype(float)


def test_tied_values_get_average_rank(either):
    df = either.createDataFrame(
        [(1, v) for v in (60, 50, 50, 40, None)], "g int, v int"
    )
    ranked_df = with_group_columns(df, ["g"], [Rank("place", col("v"))])
    assert collect_sorted_rows(ranked_df, "v", "place") == [
        (None, None),
        (40, 4),
        (50, 2.5),
        (50, 2.5),
        (60, 1),
    ]


def test_ranks_and_totals_match_pandas(either):
    columns = [
        Rank("in_group", col("v")),
        Rank("reversed", -col("v")),
        Rank("in_week", col("v") / 2, per=("week",)),
        Rank("signed_zeros", col("v") * signum(col("id") - 60.5), per=("week",)),
        Total("top", F.max("v"), per=("week",)),
        Total("rows", count("*")),
    ]
    actual = to_pandas_by_id(with_group_columns(make_skewed_df(either), ["g"], columns))
    by_group = actual.groupby("g", dropna=False).v
    by_week = actual.groupby(["g", "week"], dropna=False).v
    np.testing.assert_array_equal(actual.in_group, by_group.rank(ascending=False))
    np.testing.assert_array_equal(actual.in_week, by_week.rank(ascending=False))
    np.testing.assert_array_equal(actual.reversed, by_group.rank())
    signed_by_week = (actual.v * np.sign(actual.index - 60.5)).groupby(
        [actual.g, actual.week], dropna=False
    )
    np.testing.assert_array_equal(
        actual.signed_zeros, signed_by_week.rank(ascending=False)
    )
    np.testing.assert_array_equal(actual.top, by_week.transform("max"))
    np.testing.assert_array_equal(actual.rows, by_group.transform("size"))


def test_ranks_match_pandas_when_oversized_groups_exceed_broadcast_limit(
    cramped, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 1)
    actual = to_pandas_by_id(
        with_group_columns(
            make_skewed_df(cramped), ["g", "week"], [Rank("place", col("v"))]
        )
    )
    np.testing.assert_array_equal(
        actual.place,
        actual.groupby(["g", "week"], dropna=False).v.rank(ascending=False),
    )


def test_overall_ranks_sum_to_triangular_number(spark):
    actual = to_pandas_by_id(
        with_overall_ranks(make_skewed_df(spark), [Rank("place", col("v"))])
    )
    num_ranked = actual.v.count()
    assert actual.place.sum() == num_ranked * (num_ranked + 1) / 2
    np.testing.assert_array_equal(actual.place, actual.v.rank(ascending=False))


@pytest.fixture
def sliced(cramped):
    """Disable AQE partition coalescing so that groups span multiple partitions even in small shuffles."""
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield cramped
    cramped.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_continue_across_partitions(sliced):
    actual = to_pandas_by_id(
        with_row_number(make_skewed_df(sliced), ["g"], [desc("v"), "id"], "n")
    )
    ordered = actual.sort_values("v", ascending=False, kind="stable")
    np.testing.assert_array_equal(
        ordered.n, ordered.groupby("g", dropna=False).cumcount() + 1
    )


def test_lag_crosses_partition_boundaries(sliced):
    actual = to_pandas_by_id(
        with_previous(make_skewed_df(sliced), ["g"], ["id"], "v", "before")
    )
    np.testing.assert_array_equal(
        actual.before, actual.groupby("g", dropna=False).v.shift()
    )


def assert_stats_match_pandas(stats_df, source_df, keys: list[str]):
    actual = stats_df.toPandas().set_index(keys).sort_index()
    np.testing.assert_allclose(
        actual.filter(like="v_").astype(float),
        to_pandas_by_id(source_df).groupby(keys).v.agg(list(STATISTICS)),
    )


def test_statistics_match_pandas(either):
    df = make_skewed_df(either).fillna({"g": 0})
    assert_stats_match_pandas(describe(df, ["g"], {"v": STATISTICS}), df, ["g"])


def test_grouping_set_statistics_match_pandas(spark):
    df = make_skewed_df(spark)
    stats_df = materialize(describe_subsets(df, ["g", "week"], {"v": STATISTICS}))
    for level in ("g", "week", "g_week"):
        assert_stats_match_pandas(
            stats_df.where(col("level") == level), df, level.split("_")
        )


def test_grouping_set_statistics_within_group_match_pandas(spark):
    df = make_skewed_df(spark).fillna({"g": 0})
    stats_df = describe_subsets(df, ["week"], {"v": STATISTICS}, within=["g"])
    assert_stats_match_pandas(stats_df, df, ["g", "week"])


def test_single_row_statistics_match_pandas(spark):
    df = make_skewed_df(spark)
    assert_stats_match_pandas(
        describe_single_rows(df, ["id"], {"v": STATISTICS}), df, ["id"]
    )


def test_statistics_are_selected_by_column_type(spark):
    df = spark.createDataFrame(
        [(1, True, "a"), (1, False, "a"), (1, True, None)],
        "g int, flag boolean, t string",
    )
    stats_df = describe(df, ["g"], ["sum", "nunique"])
    assert stats_df.first().asDict() == {
        "g": 1,
        "flag_sum": 2,
        "flag_nunique": 2,
        "t_nunique": 1,
    }


def test_unknown_statistic_raises(spark):
    with pytest.raises(ValueError, match="mode"):
        describe_subsets(make_skewed_df(spark), ["g"], ["sum", "mode"])


def test_null_key_excludes_row_only_from_grouping_sets_using_that_key(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (None, 1, 7), (1, 2, 2)], "m int, e int, v int"
    )
    assert collect_sorted_rows(sum_subsets(df, ["m", "e"], ["v"])) == [
        ("e", None, 1, 12),
        ("e", None, 2, 2),
        ("m", 1, None, 7),
        ("m_e", 1, 1, 5),
        ("m_e", 1, 2, 2),
    ]


@pytest.mark.parametrize("bins", [None, 4])
def test_histograms_match_numpy(spark, bins):
    rng = np.random.default_rng(3)
    groups = {
        1: rng.normal(40, 12, 500).round(),
        2: np.array([5.0, 5, 5]),
        3: np.array([0.0, 0, 0, 0, 0, 0, 0, 8]),
    }
    rows = [(g, int(v)) for g, values in groups.items() for v in values] + [(1, None)]
    actual = histogram(
        spark.createDataFrame(rows, "g int, v int"), "v", ["g"], bins
    ).toPandas()
    for g, values in groups.items():
        auto_bin_count = max(
            len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("fd", "sturges")
        )
        counts, edges = np.histogram(
            values, bins if bins and np.ptp(values) else auto_bin_count
        )
        group_bins = actual[actual.g == g].sort_values("bin")
        np.testing.assert_array_equal(group_bins.frequency, counts)
        np.testing.assert_allclose(
            [*group_bins.lower_edge, group_bins.upper_edge.iloc[-1]], edges
        )


def test_fill_grid_adds_missing_combinations_per_group(either):
    rows = [(1, "a", week, 1) for week in (1, 2, 5, 6)] + [
        (1, None, 2, 7),
        (2, "a", 9, 3),
    ]
    df = either.createDataFrame(rows, "g int, who string, week int, n bigint")
    added_rows = [(1, None, week, 0) for week in (1, 5, 6)]
    assert Counter(
        collect_sorted_rows(fill_grid(df, ["g"], ["who"], "week"))
    ) == Counter(rows + added_rows)


def test_pivot_raises_on_multiple_rows_per_cell(spark):
    df = spark.createDataFrame(
        [(1, 1, 5), (1, 3, 6), (1, 3, 7)], "who int, week int, v int"
    )
    assert collect_sorted_rows(
        pivot_values(df, ["who"], "week", "v", {1: "a", 2: "b"})
    ) == [(1, 5, None)]
    with pytest.raises(PySparkException, match="Two rows for one cell"):
        pivot_values(df, ["who"], "week", "v", {3: "c"}).collect()


def test_zero_period_is_added_once_per_key(spark):
    df = spark.createDataFrame(
        [("a", 3, 9.5), ("a", 4, 1.0)], "who string, week int, v double"
    )
    assert collect_sorted_rows(with_zero_period(df, ["who"]).where("is_start")) == [
        ("a", 0, 0.0, True)
    ]


def test_removes_duplicates_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (None, 2), (None, 2), (1, 2)], "g int, v int"
    )
    assert collect_sorted_rows(deduplicate_within_groups(df, ["g"])) == [
        (None, 2),
        (1, None),
        (1, 2),
    ]
    assert collect_sorted_rows(top_per_group(df, ["g"], [desc("v")], 1, "place")) == [
        (None, 2, 1),
        (1, 2, 1),
    ]


def test_distinct_count_handles_full_bigint_range(spark):
    numbers = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**40, 2**63 - 1]
    df = spark.createDataFrame(
        [(1, part, n) for part in (None, 2) for n in numbers * 2],
        "g int, part int, n long",
    )
    assert collect_sorted_rows(
        count_distinct_rows(df, ["g"], ["part", "n"], "rows")
    ) == [(1, 2 * len(numbers))]


def test_changed_rows_get_first_matching_label(spark):
    stored_df = spark.createDataFrame(
        [(1, 1, 1), (2, None, 1), (3, 1, 1), (4, None, None)], "k int, a int, b int"
    )
    incoming_df = spark.createDataFrame(
        [(1, 2, 2), (2, None, 2), (3, 1, 1), (4, None, None), (5, 0, 0)],
        stored_df.schema,
    )
    changes_df = detect_changed_rows(
        stored_df, incoming_df, ["k"], {"major": ["a"], "minor": ["b"]}
    )
    assert collect_sorted_rows(changes_df, "k", "change") == [
        (1, "major"),
        (2, "minor"),
        (5, "inserted"),
    ]


def test_chains_match_sequential_traversal(either):
    rng = random.Random(2)
    steps = [(1, time, rng.randint(1, 3), rng.randint(1, 3)) for time in range(40)] + [
        (2, 5, 1, 9)
    ]
    starts = [(1, 1, 1), (1, 2, 1), (1, 3, 3), (1, 4, 8), (2, 5, 1), (3, 6, 1)]
    expected = []
    for group, chain_id, start_node in starts:
        hops, node, last_time = 0, start_node, None
        for step_group, time, source, target in steps:
            if (step_group, source) == (group, node):
                hops, node, last_time = hops + 1, target, time
        expected.append((group, chain_id, start_node, hops, node, last_time))
    chains_df = follow_chains(
        either.createDataFrame(starts, "g int, chain_id int, first int"),
        either.createDataFrame(
            steps + steps[:9], "g int, time int, source int, target int"
        ),
        ["g"],
    )
    assert collect_sorted_rows(chains_df) == expected


@pytest.mark.parametrize("settings", [{}, {"damping": 0.3, "tolerance": 1e-5}], ids=str)
def test_page_rank_matches_power_iteration(spark, settings):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (3, 2**40)]
    nodes = sorted({node for edge in edges for node in edge})
    damping = settings.get("damping", 0.85)
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        base_score = (
            1
            - damping
            + damping * sum(scores[node] for node in nodes if not out_degree[node])
        ) / len(nodes)
        scores = {
            node: base_score
            + damping
            * sum(
                scores[source] / out_degree[source]
                for source, target in edges
                if target == node
            )
            for node in nodes
        }
    actual = collect_sorted_rows(
        page_rank(
            spark.createDataFrame(edges, "source bigint, target bigint"), **settings
        )
    )
    tolerance = settings.get("tolerance", 1e-12)
    assert actual == [
        (
            node,
            in_degree[node],
            out_degree[node],
            pytest.approx(scores[node], abs=tolerance),
        )
        for node in nodes
    ]


def test_frequent_pairs_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [
        sorted(set(rng.choices([-1, 2, 2, 3, 3, 2**40, *range(4, 30)], k=i % 7)))
        for i in range(5000)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    ).coalesce(2)
    assert collect_sorted_rows(frequent_pairs(df, 0.01)) == sorted(
        (*p, n, 5000) for p, n in pair_counts.items() if n >= 50
    )
    assert frequent_pairs(df, 0.9).isEmpty()


def test_frequent_pairs_handles_many_frequent_items(spark):
    pairs_df = frequent_pairs(spark.range(20_000).selectExpr("array(id + 1, id)"), 0)
    assert (
        pairs_df.where("item_b = item_a + 1 AND baskets = 1").count()
        == pairs_df.count()
        == 20_000
    )
