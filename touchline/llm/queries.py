"""Jobs that run each corpus operator on a folder of tables with production settings and return auditable results.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Vocabularies are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from touchline.llm import (
    bpe,
    language_model,
    neighbours,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    warc,
)
from touchline.llm.frames import limit_arrow_batch_size
from touchline.llm.lattice import Vocabulary, read_piece_scores
from touchline.llm.tokenizer import get_vocabulary_path
from touchline.sources.tables import Tables

# The holdout split for each model, as (number of folds, fold excluded from training).
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (3, 1)
LIKELIHOOD_FOLD = (7, 2)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(str(Tables(spark, source).path(name)))


def is_held_out(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id``, cast to string, maps to ``fold``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, source: str, label_column: str, holdout: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .where(~is_held_out(*holdout))
        .select("doc_id", col(label_column).alias("label"))
    )


def _to_predictions(
    scores: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        is_held_out(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(documents: DataFrame, source: str) -> quality.QualityModel:
    """Train the line-level quality model on the ``quality`` labels in ``source``, excluding the held-out fold."""
    return quality.fit_quality(
        documents,
        _read_training_labels(documents.sparkSession, source, "quality", QUALITY_FOLD),
    )


def train_toxicity_model(documents: DataFrame, source: str) -> toxicity.ToxicityModel:
    """Train the toxicity lexicon on the ``toxic`` labels in ``source``, excluding the held-out fold."""
    return toxicity.fit_toxicity(
        documents,
        _read_training_labels(documents.sparkSession, source, "toxic", TOXICITY_FOLD),
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence, replacing its token ids with their CRC-32."""
    chunks = packing.chunk_documents(
        documents, get_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=0
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score (0 to 1), prediction (1 means keep) and holdout flag."""
    documents = read_table(spark, source, "documents")
    scores = quality.score_quality(documents, train_quality_model(documents, source))
    return _to_predictions(scores, QUALITY_FOLD, quality.THRESHOLD)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), prediction (1 means reject) and holdout flag."""
    documents = read_table(spark, source, "documents")
    scores = toxicity.score_toxicity(documents, train_toxicity_model(documents, source))
    return _to_predictions(scores, TOXICITY_FOLD, toxicity.THRESHOLD)


def embedding_neighbours(
    spark: SparkSession, source: str, query_stride: int = 20
) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each vector whose id is divisible by ``query_stride``."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.where(col("vec_id") % query_stride == 0)
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    records = warc.read_archives(
        spark, warc.write_archives(read_table(spark, source, "pages"), target)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_likelihoods(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability over all subword segmentations, alongside a word-level baseline."""
    vocabulary = Vocabulary(
        read_piece_scores(get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    )
    held_out = is_held_out(*LIKELIHOOD_FOLD)
    scores = language_model.score_documents(
        read_table(spark, source, "documents"), vocabulary, ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's position and checksum."""
    tokenizer_path = get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    folder = token_files.write_token_files(
        read_table(spark, source, "documents"), tokenizer_path, end_id=2, folder=target
    )
    return (
        token_files.read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing all documents into training sequences."""
    return build_packing_plan(read_table(spark, source, "documents"), tokenizer_dir)


def encoding_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return the SHA-256 of both results."""
    ranks = bpe.Ranks.read(get_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = bpe.encode_documents(read_table(spark, source, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks.token_table(spark)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
