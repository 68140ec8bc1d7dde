"""Approximate nearest neighbour search by maximum inner product, using a k-means tree with a calibrated probe count.

Inputs have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id is null, or its vector
is null, is zero, has a null or non-finite component, or does not have the index's most common dimension. Rows with the
same id are separate candidates, but are deduplicated to the greatest vector as queries. No query matches its own id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from touchline.llm.buffers import sizes_to_offsets
from touchline.llm.frames import bounded_sample, share, get_shuffle_partitions
from touchline.llm.kmeans_tree import KMeansTree
from touchline.operators.dedupe import top_per_group
from touchline.operators.reshape import union_by_name
from touchline.runtime import materialize

NUM_NEIGHBOURS = 20
TARGET_RECALL = 0.95
SAMPLE_VECTORS = 50_000
CALIBRATION_QUERIES = 256
BRANCHING_FACTOR = 32
LEAF_ROWS = 128
CELL_ROWS = 8192

_MIN_SAMPLES_PER_LEAF = 4
_PROBE_GROWTH_FACTOR = 1.1
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096
_PROBE_SCHEMA = "vec_id long, embedding array<double>, cell long, leaves array<long>"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf long"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its vector count per node, and the materialized vectors with their ``leaf`` and ``cell``.

    Leaves are laid out contiguously, with siblings adjacent, and partitioned into cells of about ``cell_rows`` vectors.
    A cell therefore holds several small leaves, or part of a leaf that is oversized because of duplicate vectors.
    """

    tree: KMeansTree
    rows: np.ndarray
    cell_rows: int
    vectors: DataFrame


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    df = df.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return df if dimensions is None else df.where(size("embedding") == dimensions)


def _prepare_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    valid_queries = _filter_valid_vectors(queries, index.tree.centres.shape[1]).where(
        lit(bool(index.rows.any()))
    )
    return valid_queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def build_index(
    vectors: DataFrame,
    sample_vectors: int = SAMPLE_VECTORS,
    branching: int = BRANCHING_FACTOR,
    leaf_rows: int = LEAF_ROWS,
    cell_rows: int = CELL_ROWS,
) -> VectorIndex:
    """Fit the tree on up to ``sample_vectors`` vectors, then materialize every vector with its assigned leaf.

    Leaves target ``leaf_rows`` vectors, as far as the sample's resolution allows. Cells are evenly sized and hold at
    most about ``cell_rows`` vectors.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(size("embedding").alias("size")).count()
    )
    dimensions, num_vectors = dimension_counts.orderBy(
        desc("count"), "size"
    ).first() or (1, 0)
    valid_vectors = _filter_valid_vectors(vectors, dimensions)
    sample = (
        bounded_sample(valid_vectors, "vec_id", sample_vectors)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    samples_per_leaf = max(
        _MIN_SAMPLES_PER_LEAF, leaf_rows * len(sample) / max(num_vectors, 1)
    )
    tree = KMeansTree.fit(
        _to_matrix(sample) if len(sample) else np.zeros((1, dimensions)),
        branching,
        samples_per_leaf,
    )
    tree_bc = share(vectors.sparkSession, tree)

    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree_bc.value.leaves_of(_to_matrix(embeddings)))

    with_leaves = materialize(
        valid_vectors.withColumn("leaf", arrow_udf(assign_leaves, "long")("embedding"))
    )
    leaf_counts = with_leaves.groupBy("leaf").count().toArrow()
    node_sizes = np.zeros(len(tree.children), np.int64)
    node_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    spans = pa.table(
        {
            "leaf": np.arange(len(node_sizes)),
            "first": sizes_to_offsets(node_sizes)[:-1],
            "rows": node_sizes,
        }
    )
    position = col("first") + pmod(
        xxhash64("vec_id", monotonically_increasing_id()), "rows"
    )
    with_spans = with_leaves.join(
        broadcast(vectors.sparkSession.createDataFrame(spans)), "leaf"
    )
    cell_rows = ceil(num_vectors / ceil(num_vectors / cell_rows)) if num_vectors else 1
    with_cells = with_spans.select(
        "vec_id", "embedding", "leaf", floor(position / cell_rows).alias("cell")
    )
    return VectorIndex(tree, node_sizes, cell_rows, with_cells)


def _iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal values. Values must be non-negative."""
    bounds = np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist()
    return ((values[start], slice(start, end)) for start, end in pairwise(bounds))


def _rerank_top_k(
    query_batch: pa.RecordBatch,
    candidates: pa.RecordBatch,
    approx_scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates, given ``approx_scores`` that are ``-inf`` for unprobed pairs.

    Every pair that could make the top ``k`` is rescored individually, so that scores do not depend on how the
    matrices were batched and identical vectors tie exactly.
    """
    query_ids, vec_ids = (
        batch["vec_id"].to_numpy() for batch in (query_batch, candidates)
    )
    queries, vectors = (
        _to_matrix(batch["embedding"]) for batch in (query_batch, candidates)
    )
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    kth = -min(k, len(vectors))
    thresholds = np.maximum(
        np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance,
        np.finfo(float).min,
    )
    rows, columns = np.divmod(
        np.flatnonzero(approx_scores >= thresholds[:, None]), len(vectors)
    )
    scores = np.zeros(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        pairs = slice(start, start + _PAIR_BATCH_SIZE)
        scores[pairs] += (queries[rows[pairs]] * vectors[columns[pairs]]).sum(axis=1)
    top_k = np.lexsort([vec_ids[columns], -scores, rows])[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    neighbours = {
        "vec_id": vec_ids[columns[top_k]],
        "score": scores[top_k],
        "leaf": candidates["leaf"].take(columns[top_k]),
    }
    return pa.record_batch({"query_id": query_ids[rows[top_k]], **neighbours})


def _search_cell(
    query_batch: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` within a cell, scoring each leaf against only the queries that probe it."""
    queries, vectors = (
        _to_matrix(batch["embedding"]) for batch in (query_batch, candidates)
    )
    probed_leaves = query_batch["leaves"].flatten().to_numpy()
    query_rows = query_batch["leaves"].value_parent_indices().to_numpy()
    approx_scores = np.full((len(queries), len(vectors)), -np.inf)
    for leaf, columns in _iter_runs(candidates["leaf"].to_numpy()):
        rows = query_rows[probed_leaves == leaf]
        approx_scores[rows, columns] = queries[rows] @ vectors[columns].T
    return _rerank_top_k(query_batch, candidates, approx_scores, k)


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's vectors and stream its queries against them. Input must be sorted by cell, vectors first."""
    keyed_batches = (
        (key, batch[run])
        for batch in batches
        for key, run in _iter_runs(
            2 * batch["cell"].to_numpy() + np.asarray(batch["leaf"].is_null())
        )
    )
    for _, cell_batches in groupby(keyed_batches, lambda item: item[0] // 2):
        candidates = []
        for key, rows in cell_batches:
            if key % 2 == 0:
                candidates = [pa.concat_batches([*candidates, rows])]
            elif candidates:
                for start in range(0, rows.num_rows, _QUERY_BATCH_SIZE):
                    yield _search_cell(
                        rows.slice(start, _QUERY_BATCH_SIZE), *candidates, k
                    )


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
) -> tuple[int, float]:
    """Return the number of leaves to probe per query and the resulting recall on up to ``calibration_queries`` queries.

    Ground truth comes from one full scan of the index. The probe count increases until the mean recall minus one
    standard error reaches the target.
    """
    sample = bounded_sample(
        _prepare_queries(queries, index), "vec_id", calibration_queries
    ).toArrow()
    if not sample.num_rows:
        return 1, 1.0
    queries_bc = share(
        queries.sparkSession, sample.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
    )

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in batches:
            for query_batch in queries_bc.value:
                yield _rerank_top_k(
                    query_batch,
                    candidates,
                    _to_matrix(query_batch["embedding"])
                    @ _to_matrix(candidates["embedding"]).T,
                    k,
                )

    ground_truth = (
        _rank_candidates(index.vectors.mapInArrow(search_exact, _CANDIDATE_SCHEMA), k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    query_by_id = dict(
        zip(
            sample["vec_id"].to_pylist(),
            _to_matrix(sample["embedding"].combine_chunks()),
        )
    )
    probe_ranks = []
    for query_id, leaves in ground_truth.collect():
        probe_order = (
            leaf
            for leaf in index.tree.best_bins_first(query_by_id[query_id])
            if index.rows[leaf]
        )
        rank_by_leaf = {leaf: rank for rank, leaf in enumerate(probe_order, 1)}
        probe_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
    visits = 1
    while True:
        recalls = np.array([(ranks <= visits).mean() for ranks in probe_ranks] or [1.0])
        if recalls.mean() - recalls.std() / np.sqrt(len(recalls)) >= min(
            target_recall, 1.0
        ):
            return visits, float(recalls.mean())
        visits = ceil(visits * _PROBE_GROWTH_FACTOR)


def search(
    index: VectorIndex, queries: DataFrame, visits: int, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's approximate top ``k``.

    A query probes ``visits`` leaves, or more if those cannot supply ``k`` results. Ties go to the smaller ``vec_id``.
    Each query is shuffled once to every cell containing one of its leaves; indexed vectors are never replicated.
    """
    spark = queries.sparkSession
    cell_rows = index.cell_rows
    index_bc = share(
        spark, (index.tree, index.rows.tolist(), sizes_to_offsets(index.rows).tolist())
    )

    def get_leaves_by_cell(query: np.ndarray) -> dict[int, list[int]]:
        (tree, node_sizes, offsets), leaves_by_cell, num_candidates = (
            index_bc.value,
            {},
            0,
        )
        for num_probed, leaf in enumerate(
            filter(node_sizes.__getitem__, tree.best_bins_first(query)), 1
        ):
            for cell in range(
                offsets[leaf] // cell_rows, (offsets[leaf + 1] - 1) // cell_rows + 1
            ):
                leaves_by_cell.setdefault(cell, []).append(leaf)
            num_candidates += node_sizes[leaf]
            if num_probed >= visits and num_candidates > k:
                break
        return leaves_by_cell

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                probe_plans = enumerate(
                    map(get_leaves_by_cell, _to_matrix(query_batch["embedding"]))
                )
                rows, cells, leaves = zip(
                    *(
                        (row, *probe)
                        for row, plan in probe_plans
                        for probe in plan.items()
                    )
                )
                yield query_batch.take(list(rows)).append_column(
                    "cell", cells
                ).append_column("leaves", leaves)

    probes = _prepare_queries(queries, index).mapInArrow(route_queries, _PROBE_SCHEMA)
    partitioned = union_by_name([index.vectors, probes]).repartition(
        get_shuffle_partitions(spark), "cell"
    )
    ordered = partitioned.sortWithinPartitions("cell", asc_nulls_last("leaf"))
    candidates = ordered.mapInArrow(
        lambda batches: _search_cells(batches, k), _CANDIDATE_SCHEMA
    )
    return _rank_candidates(candidates, k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index ``vectors``, calibrate the probe count on ``queries``, and return each query's top ``k`` neighbours."""
    index = build_index(vectors)
    return search(index, queries, calibrate(index, queries, k, target_recall)[0], k)
