"""Test k-means tree search against brute-force inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from touchline.llm.kmeans_tree import KMeansTree
from touchline.llm.neighbours import build_index, calibrate, nearest_neighbours, search


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.lexsort([np.arange(len(vectors)), -scores]).tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def make_clustered_vectors(num_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[rng.integers(0, 40, num_rows)]
    return (centroids + 0.4 * rng.normal(size=(num_rows, 16))) * rng.uniform(
        0.5, 2, (num_rows, 1)
    )


def test_best_bin_first_visits_each_leaf_of_deep_tree_once():
    vectors = make_clustered_vectors(1000)
    tree = KMeansTree.fit(vectors, branching=3, leaf_rows=10)
    visit_order = list(tree.best_bins_first(vectors[0]))
    assert sorted(visit_order) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert len(visit_order) > 100 and set(tree.leaves_of(vectors)) <= set(visit_order)
    assert (
        tree.leaves_of(vectors[[(vectors @ vectors[0]).argmax()]])[0] in visit_order[:5]
    )


def test_calibrated_search_meets_recall_target_and_skips_most_leaves(spark):
    vectors = make_clustered_vectors(6000)
    df = table(spark, enumerate(vectors))
    queries_df = df.where("vec_id % 10 = 0")
    index = build_index(df, sample_vectors=2000, branching=6, leaf_rows=40)
    assert index.rows.sum() == len(vectors)
    (low_recall_visits, _), (visits, recall) = (
        calibrate(index, queries_df, 10, target, 100) for target in (0.5, 0.95)
    )
    assert (
        low_recall_visits < visits < np.count_nonzero(index.rows) / 4 and recall >= 0.95
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(vectors, range(0, 6000, 10), 10)
    }
    actual = collect_sorted_rows(
        search(index, queries_df, visits, 10), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.92 * len(expected)


def test_duplicate_vectors_are_split_across_cells_and_ties_break_by_id(spark):
    vectors = make_clustered_vectors(300)
    vectors[::3] = vectors[0] * 3
    df = table(spark, enumerate(vectors))
    index = build_index(df, leaf_rows=20, cell_rows=16)
    assert (
        index.vectors.groupBy("cell").count().selectExpr("max(count)").first()[0] < 32
    )
    result_df = search(index, df.where("vec_id % 20 = 0"), visits=10**6, k=5)
    assert collect_sorted_rows(result_df) == brute_force_knn(
        vectors, range(0, 300, 20), 5
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    rows = [
        (1, [1, 0]),
        (2, [-1, 0]),
        (3, [0, 2]),
        (3, [0, 1]),
        (None, [5, 5]),
        *enumerate(invalid_vectors, 10),
    ]
    df = table(spark, rows)
    assert collect_sorted_rows(nearest_neighbours(df, df)) == [
        *[(1, 1, 3, 0.0), (1, 2, 3, 0.0), (1, 3, 2, -1.0)],
        *[(2, 1, 3, 0.0), (2, 2, 3, 0.0), (2, 3, 1, -1.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_result_is_empty_without_candidates(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, [(1, [1.0])])).isEmpty()
