"""Exact co-occurrence counts for frequent item pairs in baskets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sort_array, try_divide

from touchline.runtime import materialize

# Pair occurrences a task buffers before aggregating them, regardless of item cardinality.
PAIRS_PER_BATCH = 4_000_000
_PAIR_COUNTS_SCHEMA = "item_a bigint, item_b bigint, baskets bigint"


def frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least a ``min_support`` fraction of baskets.

    ``baskets`` has one column, a short array of distinct integers. The result includes each pair's
    ``baskets`` count and ``total_baskets``. Tasks pre-aggregate pairs instead of emitting a row per occurrence.
    """
    baskets = materialize(
        baskets.toDF("items").select(sort_array("items").alias("items"))
    )
    total_baskets = baskets.count()
    return (
        baskets.mapInArrow(_count_pairs, _PAIR_COUNTS_SCHEMA)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .where(try_divide("baskets", lit(total_baskets)) >= min_support)
        .withColumn("total_baskets", lit(total_baskets).cast("bigint"))
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, item_codes = np.unique(
            batch["items"].flatten().to_numpy().astype(np.int64), return_inverse=True
        )
        basket_ids = np.append(batch["items"].value_parent_indices().to_numpy(), -1)
        left_indices = np.arange(len(item_codes))
        offset = 0
        pair_buffer = []
        while len(left_indices):
            offset += 1
            left_indices = left_indices[
                basket_ids[left_indices] == basket_ids[left_indices + offset]
            ]
            pair_buffer.append(
                item_codes[left_indices] * len(items)
                + item_codes[left_indices + offset]
            )
            if not len(left_indices) or sum(map(len, pair_buffer)) > PAIRS_PER_BATCH:
                pair_codes, counts = np.unique(
                    np.concatenate(pair_buffer), return_counts=True
                )
                item_a, item_b = items[np.stack(np.divmod(pair_codes, len(items)))]
                yield pa.record_batch(
                    {"item_a": item_a, "item_b": item_b, "baskets": counts}
                )
                pair_buffer = []
