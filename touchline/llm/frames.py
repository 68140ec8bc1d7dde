"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from touchline.llm.buffers import CHUNK_BYTES, runs, get_byte_lengths
from touchline.runtime import materialize

# Number of tasks to spread a skewed join key across, such as one that covers a third of all rows.
NUM_SALTS = 1024
BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_RESOLUTION = 2**52


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes rather than 10,000 long texts, unless a size is already configured."""
    spark.conf.set(
        _BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    )


def utf8(text: Column | str = "text") -> Column:
    """Cast text to binary so that malformed UTF-8 cannot fail a task. Nulls become empty bytes."""
    return coalesce(col(text) if isinstance(text, str) else text, lit("")).cast(
        "binary"
    )


def select_text_columns(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as bigint, ``text`` as binary, and any ``extra_columns``."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        utf8().alias("text"),
        *extra_columns
    )


def map_texts(
    func: Callable[[pa.Array], np.ndarray | pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text with an Arrow UDF that calls ``func`` on chunks of about ``chunk_bytes`` bytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[chunk]))
                for chunk in runs(get_byte_lengths(texts), chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(utf8(text))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_deterministic(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same rows, partitioning and order on every evaluation.

    A plain file scan is already deterministic and is returned unchanged. Anything else is materialized.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        df
        if is_deterministic and plan.nodeName() == "LogicalRelation"
        else materialize(df)
    )


class _PickleByValue:
    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each Python worker loads it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by smallest ``key`` hash. The result does not depend on partitioning.

    Rows are pre-filtered by a hash threshold, so the cost of the final sort does not grow with the table.
    """
    key_hash = pmod(xxhash64(key, lit("sample")), lit(_SAMPLE_RESOLUTION))
    fraction = min(1.0, (2 * max_rows + 50) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _SAMPLE_RESOLUTION))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of up to ``max_rows`` distinct texts.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1, or without a document, are ignored.
    Texts are deduplicated, and conflicting labels for the same id or text resolve to 1.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("label").try_cast("double").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sampled = select_text_columns(documents).join(
        broadcast(bounded_sample(doc_labels, "doc_id", max_rows)), "doc_id"
    )
    one_text_per_id = sampled.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return one_text_per_id.groupBy("text").agg(F.max("label").alias("label"))


def join_salted(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_column: str, how: str
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``join_key``, using salting to handle key skew.

    The salt is a hash of ``salt_column``. Each lookup row is replicated only for the salts that occur with its key.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_column), lit(NUM_SALTS)))
    salted_lookup = salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")
