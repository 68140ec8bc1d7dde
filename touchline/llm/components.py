"""Local and distributed connected components over an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from touchline.runtime import materialize

EDGES_PER_TASK = 500_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _relabel_nodes(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF(column, "_parent"), column, "left")
    return joined.withColumn(column, coalesce("_parent", column)).select(*df.columns)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.concat_batches(partition_batches)
        yield pa.record_batch(
            dict(
                zip(
                    "ab",
                    compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy()),
                )
            )
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to ``root``, the smallest node in its component. Roots are omitted.

    Each iteration repartitions the edges evenly and reduces each partition to star graphs. Every node then points to
    its smallest neighbor, pointer jumping finds the roots, and each tree is contracted to one node. Both loops take
    O(log n) iterations. High-degree nodes only pass through partial min aggregations and skew joins that Spark splits.
    """
    edges = materialize(edges.where("a != b"))
    roots = edges.limit(0).toDF("node", "root")
    while num_edges := edges.count():
        stars = materialize(
            edges.repartition(ceil(num_edges / edges_per_task)).mapInArrow(
                _contract_to_stars, "a long, b long"
            )
        )
        parents = materialize(stars.groupBy("a").agg(F.min("b").alias("b")))
        while parents.join(
            parents.select(col("a").alias("b")), "b", "left_semi"
        ).count():
            parents = materialize(_relabel_nodes(parents, "b", parents))
        roots = _relabel_nodes(roots, "root", parents).union(parents)
        edges = materialize(
            _relabel_nodes(_relabel_nodes(stars, "a", parents), "b", parents).where(
                "a != b"
            )
        )
    return roots
