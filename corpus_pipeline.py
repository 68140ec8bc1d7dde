"""Corpus pipeline: filter toxic, low-quality and near-duplicate documents, then pack the rest into training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory, from which the two
classifiers read their labels. Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.quality import drop_low_quality
from touchline.llm.queries import (
    build_packing_plan,
    train_quality_model,
    read_table,
    train_toxicity_model,
)
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.toxicity import drop_toxic
from touchline.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the lexicon flags as toxic. Null and empty texts are kept; duplicate rows get the same result."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with too few good lines, including null and empty texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each SimHash group, that with the smallest id; a null id loses and a repeated row stays once."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's chunks into 2,048-token sequences. A null or empty text becomes a single EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
