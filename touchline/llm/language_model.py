"""Document likelihood under a subword model, summed over all segmentations, and under a word-level baseline.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Pieces never cross word
boundaries, so a document's lattice is a chain of word lattices and each distinct word is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    when,
)

from touchline.llm.buffers import (
    to_list_array,
    factorize,
    sizes_to_offsets,
    split_batches,
    split_words,
    sum_by_row,
)
from touchline.llm.frames import share, select_text_columns, utf8
from touchline.llm.lattice import Lattice, Vocabulary
from touchline.runtime import materialize

# Maximum number and byte length of the words whose scores are broadcast. All other words are scored through a join.
FREQUENT_WORDS = 400_000
FREQUENT_WORD_BYTES = 64
# Weight of the vocabulary's original scores, as a pseudo-count of pieces seen in training.
PRIOR_PIECES = 100_000

_COUNT_BATCH_BYTES = 8 * 2**20
_LATTICE_BATCH_BYTES = 2**16
_END_TOKEN = b""
_MEASURES = ("n_known", "base_score", "score", "vocabulary_score")


@dataclass(frozen=True)
class _CorpusStats:
    """Token, distinct token and document counts for the training corpus."""

    tokens: int
    distinct: int
    documents: int


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        word_ids, unique_words = factorize(words)
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        train_counts = np.bincount(
            word_ids[np.repeat(is_training, np.diff(offsets))],
            minlength=len(unique_words),
        )
        yield pa.record_batch(
            {
                "word": unique_words,
                "trained": train_counts,
                "seen": np.bincount(word_ids),
            }
        )
        yield pa.record_batch(
            {
                "word": [_END_TOKEN],
                "trained": [is_training.sum()],
                "seen": [batch.num_rows],
            }
        )


def _adapt_log_probabilities(
    counts: DataFrame, vocabulary: Vocabulary, prior_pieces: float
) -> np.ndarray:
    """Return piece log-probabilities after one EM step on the training words, using the vocabulary as the prior."""
    vocabulary_bc = share(counts.sparkSession, vocabulary)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prior = vocabulary_bc.value.log_probabilities
        piece_counts = np.zeros(len(prior))
        for batch in split_batches(batches, "word", _LATTICE_BATCH_BYTES):
            piece_counts += Lattice(vocabulary_bc.value, batch["word"]).expected_counts(
                prior, batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    train_counts = counts.where(
        (col("trained") > 0) & (col("word") != _END_TOKEN)
    ).select("word", "trained")
    expected = (
        train_counts.mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    piece_counts = prior_pieces * np.exp(vocabulary.log_probabilities)
    piece_counts[expected[0].to_numpy()] += expected[1].to_numpy()
    return np.log(piece_counts / piece_counts.sum())


def _compute_word_scores(
    counts: DataFrame, stats: _CorpusStats, vocabulary: Vocabulary, prior_pieces: float
) -> DataFrame:
    """Compute each word's per-occurrence contribution to every measure. The end token is the empty word."""
    model_bc = share(
        counts.sparkSession,
        (vocabulary, _adapt_log_probabilities(counts, vocabulary, prior_pieces)),
    )
    end_prob = (stats.documents + 1) / (stats.tokens + 2)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, adapted_log_probs = model_bc.value
        for batch in split_batches(batches, "word", _LATTICE_BATCH_BYTES):
            lattice, train_counts = (
                Lattice(vocab, batch["word"]),
                batch["trained"].to_numpy(),
            )
            is_end = pc.equal(batch["word"], _END_TOKEN).to_numpy(zero_copy_only=False)
            log_likelihoods = (
                np.where(
                    is_end,
                    log10(end_prob),
                    lattice.log_likelihoods(log_probs) / log(10) + log10(1 - end_prob),
                )
                for log_probs in (adapted_log_probs, vocab.log_probabilities)
            )
            base_scores = np.log10(
                (train_counts + 1) / (stats.tokens + stats.distinct + 1)
            )
            measures = dict(
                zip(
                    _MEASURES,
                    ((train_counts > 0).astype(float), base_scores, *log_likelihoods),
                )
            )
            yield pa.record_batch(
                {"word": batch["word"], "seen": batch["seen"], **measures}
            )

    return counts.mapInArrow(
        score_words,
        "word binary, seen long, " + ", ".join(f"{name} double" for name in _MEASURES),
    )


def _select_frequent_words(words: DataFrame, max_words: int) -> DataFrame:
    """Select the end token and up to ``max_words`` of the most frequent short words."""
    short_words = words.where(length("word") <= FREQUENT_WORD_BYTES)
    frequency_bucket = floor(8 * log2("seen"))
    min_bucket, num_words = 0, 0
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        num_words += size
        if num_words > max_words:
            min_bucket = bucket + 1
            break
    return short_words.where(
        (frequency_bucket >= min_bucket) | (col("word") == _END_TOKEN)
    ).drop("seen")


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column | None = None,
    prior_pieces: float = PRIOR_PIECES,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true (all rows by default), then score every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and three log10
    probabilities. ``vocabulary_score`` sums over all segmentations using the original vocabulary scores, and ``score``
    does the same after one EM step on the training words. ``base_score`` uses word counts with add-one smoothing.
    Null or empty text is scored as just the end token. Without training rows, the vocabulary scores are unchanged.
    """
    is_training = (
        lit(True) if is_training is None else coalesce(is_training, lit(False))
    )
    texts = documents.select(utf8().alias("text"), is_training.alias("is_training"))
    grouped = texts.mapInArrow(
        _count_words, "word binary, trained long, seen long"
    ).groupBy("word")
    counts = materialize(
        grouped.agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    )
    aggs = (
        F.sum("trained"),
        count_if(col("trained") > 0),
        F.sum(when(col("word") == _END_TOKEN, col("trained"))),
    )
    stats = _CorpusStats(*(total or 0 for total in counts.agg(*aggs).first()))
    word_scores = materialize(
        _compute_word_scores(counts, stats, vocabulary, prior_pieces)
    )
    frequent_bc = share(
        documents.sparkSession,
        _select_frequent_words(word_scores, frequent_words).toArrow().combine_chunks(),
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = frequent_bc.value
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            tokens, offsets = split_words(batch["text"])
            word_ids = pc.index_in(tokens, lookup["word"])
            rare_offsets = sizes_to_offsets(
                word_ids.is_null().to_numpy(zero_copy_only=False)
            )[offsets]
            sums = {
                "n_tokens": np.diff(offsets) + 1,
                "rare": to_list_array(tokens.filter(word_ids.is_null()), rare_offsets),
            }
            frequent_ids = word_ids.drop_null().to_numpy()
            end_id = pc.index(lookup["word"], _END_TOKEN).as_py()
            for name in _MEASURES:
                values = lookup[name].to_numpy()
                sums[name] = (
                    sum_by_row(values.take(frequent_ids), offsets - rare_offsets, float)
                    + values[end_id]
                )
            yield pa.record_batch({"doc_id": batch["doc_id"], **sums})

    schema = "doc_id long, n_tokens long, rare array<binary>, " + ", ".join(
        f"{name} double" for name in _MEASURES
    )
    partial_scores = select_text_columns(documents).mapInArrow(
        sum_frequent_scores, schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", explode("rare").alias("word")).join(
        word_scores, "word"
    )
    rare_scores = rare_words.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _MEASURES)
    )
    n_known, *scores = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in _MEASURES
    )
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.cast("bigint").alias("n_known"),
        lit(stats.tokens).cast("bigint").alias("train_tokens"),
        *scores,
    )
