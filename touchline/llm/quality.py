"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from touchline.llm.buffers import (
    to_binary_array,
    to_list_array,
    factorize,
    flatten_binary,
    sizes_to_offsets,
    split_batches,
    split_words,
    sum_by_row,
)
from touchline.llm.crf import LinearChainCRF, fit_crf
from touchline.llm.frames import labelled_sample, map_texts, select_text_columns

THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 5000
SAMPLE_LINES_PER_DOCUMENT = 32

# Byte classes whose per-line ratios are used as features: uppercase, digits, sentence punctuation and other symbols.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_LOOKUP = sum(
    np.isin(range(256), list(members)) * np.uint8(class_id)
    for class_id, members in enumerate(_BYTE_CLASSES, 1)
)
_SENTENCE_ENDS = list(b".!?\"'")
_NUM_LINE_FEATURES = 13


class LineBatch(NamedTuple):
    """The flattened non-blank lines of a batch of texts. ``offsets`` holds the index of each text's first line."""

    features: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def extract_line_features(texts: pa.Array) -> LineBatch:
    """Split texts on line feeds and extract language-independent surface features for each non-blank line."""
    data, text_offsets = flatten_binary(texts)
    bounds = np.union1d(text_offsets, np.flatnonzero(data == ord("\n")) + 1)
    words, word_offsets = split_words(to_binary_array(data, bounds))
    non_blank = np.flatnonzero(np.diff(word_offsets))
    starts, ends, word_offsets = (
        bounds[non_blank],
        bounds[non_blank + 1],
        np.append(word_offsets[non_blank], len(words)),
    )
    word_data, word_bounds = flatten_binary(words)
    n_words = np.diff(word_offsets)
    n_word_bytes = np.diff(word_bounds[word_offsets])

    byte_classes = _BYTE_CLASS_LOOKUP[data]
    line_bounds = np.append(starts, len(data))
    uppercase_ratio, digit_ratio, punctuation_ratio, symbol_ratio = (
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), line_bounds))
        / n_word_bytes
        for class_id in range(1, 5)
    )
    word_ids, unique_words = factorize(words)
    line_word_keys = (
        np.repeat(np.arange(len(non_blank)) * len(unique_words), n_words) + word_ids
    )
    adjacent_repeats, total_repeats = (
        sum_by_row(np.diff(keys, prepend=-1) == 0, word_offsets)
        for keys in (line_word_keys, np.sort(line_word_keys))
    )
    word_sizes = np.diff(word_bounds)
    columns = [
        uppercase_ratio,
        digit_ratio,
        punctuation_ratio,
        symbol_ratio,
        sum_by_row(
            _BYTE_CLASS_LOOKUP[word_data[word_bounds[1:] - 1]] == len(_BYTE_CLASSES),
            word_offsets,
        )
        / n_words,
        adjacent_repeats / n_words,
        total_repeats / n_words,
        sum_by_row(word_sizes == 1, word_offsets) / n_words,
        sum_by_row((word_sizes == 2) | (word_sizes == 3), word_offsets) / n_words,
        np.log(np.minimum(n_word_bytes / n_words, 30)),
        np.log(np.minimum(n_words, 500)),
        np.isin(word_data[word_bounds[word_offsets[1:]] - 1], _SENTENCE_ENDS),
        np.ones(len(non_blank)),
    ]
    offsets = np.searchsorted(starts, text_offsets)
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
    return LineBatch(
        np.column_stack(columns),
        offsets,
        relative_starts,
        ends - starts - (data[ends - 1] == ord("\n")),
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at text boundaries."""
    is_boundary = np.zeros(len(features) + 1, bool)
    is_boundary[offsets] = True
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    return np.hstack(
        [
            features,
            prev_features * ~is_boundary[:-1, None],
            next_features * ~is_boundary[1:, None],
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over lines, where label 1 marks a good line."""

    chain: LinearChainCRF

    def good_lines(self, texts: pa.Array) -> tuple[LineBatch, np.ndarray]:
        """Return the non-blank lines and the probability that each one is good."""
        lines = extract_line_features(texts)
        return lines, self.chain.marginals(
            add_context_features(lines.features, lines.offsets), lines.offsets
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the expected fraction of a text's bytes in good lines, or 0 for null or blank text."""

        def compute_scores(texts: pa.Array) -> np.ndarray:
            lines, p_good = self.good_lines(texts)
            expected_good_bytes = sum_by_row(p_good * lines.sizes, lines.offsets, float)
            return np.minimum(
                expected_good_bytes
                / np.maximum(sum_by_row(lines.sizes, lines.offsets), 1),
                1.0,
            )

        return map_texts(compute_scores, text, "double")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines_per_document: int = SAMPLE_LINES_PER_DOCUMENT,
) -> QualityModel:
    """Fit a quality model on a sample of labelled documents (``label`` 1 is good).

    Uses at most ``sample_documents`` documents and ``sample_lines_per_document`` lines from each. Lines inherit their
    document's label. Half of the documents are concatenated in pairs so that the CRF also learns transitions between
    good and bad lines. With no labels, the model predicts 0.5 for every line.
    """

    def sample_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            lines = extract_line_features(batch["text"])
            n_available = np.diff(lines.offsets)
            n_sampled = np.minimum(n_available, sample_lines_per_document)
            sample_starts = lines.offsets[:-1] + batch["draw"].to_numpy() % (
                n_available - n_sampled + 1
            )
            line_indices = np.arange(n_sampled.sum()) + np.repeat(
                sample_starts - sizes_to_offsets(n_sampled)[:-1], n_sampled
            )
            features = to_list_array(
                lines.features[line_indices].ravel(),
                sizes_to_offsets(n_sampled) * _NUM_LINE_FEATURES,
            )
            yield batch.select(["draw", "label"]).append_column(
                "lines", n_sampled
            ).append_column("features", features)

    sample = labelled_sample(documents, labels, sample_documents).withColumn(
        "draw", xxhash64("text")
    )
    training_data = sample.mapInArrow(
        sample_line_features, "draw long, label int, lines long, features array<double>"
    ).toArrow()
    training_data = training_data.sort_by("draw")
    features = (
        training_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_LINE_FEATURES)
    )
    line_counts = training_data["lines"].to_numpy()
    offsets = np.append(
        np.delete(sizes_to_offsets(line_counts)[:-1], np.s_[3::4]), len(features)
    )
    line_labels = np.repeat(training_data["label"].to_numpy(), line_counts)
    return QualityModel(
        fit_crf(add_context_features(features, offsets), line_labels, offsets)
    )


def label_lines(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per non-blank line with ``doc_id``, ``start`` and ``length`` (both in bytes), and ``p_good``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            lines, p_good = model.good_lines(batch["text"])
            doc_ids = batch["doc_id"].take(
                np.repeat(np.arange(batch.num_rows), np.diff(lines.offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": lines.starts,
                    "length": lines.sizes,
                    "p_good": p_good,
                }
            )

    return select_text_columns(documents).mapInArrow(
        label_batches, "doc_id bigint, start bigint, length bigint, p_good double"
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the ``doc_id`` and quality ``score`` of every row."""
    return documents.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, with all columns. Any positive threshold drops blank texts."""
    return documents.where(model.score() >= threshold)
