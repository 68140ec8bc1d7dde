"""Streaming deduplication of redelivered rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row for each non-null integer ``id``, across all micro-batches.

    Unlike its batch counterpart, Spark's streaming deduplication shuffles every duplicate to the task
    that owns the id. Deduplicating each Arrow batch first limits the skew from heavily redelivered ids.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"].to_numpy(), return_index=True)[1])

    return (
        df.dropna(subset="id")
        .mapInArrow(deduplicate_batches, df.schema)
        .dropDuplicates(["id"])
    )
