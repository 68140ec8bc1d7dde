"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is a bag of words weighted by term frequency. The probability that two signatures match in a given sample
equals the weighted Jaccard similarity: the sum of the per-term minimum weights over the sum of the maximum weights.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    length,
    lit,
    regexp_extract_all,
    size,
    try_divide,
    when,
    zip_with,
)
from xxhash import xxh64_intdigest

from touchline.llm.buffers import (
    to_binary_array,
    to_list_array,
    factorize,
    runs,
    get_byte_lengths,
    split_words,
)
from touchline.llm.frames import utf8

NUM_HASHES = 128

_SAMPLE_TYPE = np.dtype(">u2")
_CHUNK_BYTES = 8 * 2**20
_SAMPLE_BATCH_SIZE = 32
_TERM_BATCH_SIZE = 1024
# The increment and the two multipliers of the SplitMix64 generator.
_STRIDE = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_UNIFORMS_PER_SAMPLE = 5


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def compute_weighted_hashes(
    terms: np.ndarray, weights: np.ndarray, batch_index: int
) -> np.ndarray:
    """Hash each weighted term for one batch of 32 samples; a document keeps the minimum. ``terms`` are 64-bit hashes.

    The random numbers depend only on the term and the sample, which makes the sampling consistent. The high 32 bits
    of each result are the sort key, and the low 32 bits identify the term and its quantized log weight.
    """
    num_draws = _UNIFORMS_PER_SAMPLE * _SAMPLE_BATCH_SIZE // 4
    counters = np.arange(
        batch_index * num_draws + 1, (batch_index + 1) * num_draws + 1, dtype=np.uint64
    ).reshape(_UNIFORMS_PER_SAMPLE, 1, -1)
    uniform = (
        _mix_bits(terms[:, None] + counters * _STRIDE).view("<u2").astype(np.float32)
    )
    uniform += 0.5
    uniform *= 2.0**-16
    # r and c follow Gamma(2, 1), the sum of two exponentials.
    r, c = -np.log(uniform[:2] * uniform[2:4])
    beta = uniform[4]
    quantized = np.floor(np.log(weights, dtype=np.float32)[:, None] / r + beta)
    hashes = np.empty((*quantized.shape, 2), "<i4")
    hashes[..., 0] = quantized.astype(np.int32) + terms.astype(np.int32)[:, None]
    hashes[..., 1] = (c * np.exp(r * (beta - quantized - 1))).view(np.int32)
    return hashes.view("<u8")[..., 0]


def _compute_signature_batch(texts: pa.Array, samples: int) -> pa.Array:
    words, word_offsets = split_words(texts)
    word_ids, unique_words = factorize(words)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, unique_words.to_numpy(zero_copy_only=False)), np.uint64
    )
    doc_prefixes = np.arange(len(texts) + 1) << 32
    keys, counts = np.unique(
        np.repeat(doc_prefixes[:-1], np.diff(word_offsets)) | word_ids,
        return_counts=True,
    )
    offsets = np.searchsorted(keys, doc_prefixes).tolist()
    # A word usually has the same count in many texts, so hash each distinct (word, count) pair only once.
    unique_pairs, pair_indices = np.unique(keys << 32 | counts, return_inverse=True)
    terms = word_hashes[unique_pairs >> 32]
    weights = unique_pairs & 2**32 - 1

    min_hashes = np.full(
        (-(-samples // _SAMPLE_BATCH_SIZE), len(texts), _SAMPLE_BATCH_SIZE),
        2**64 - 1,
        np.uint64,
    )
    weighted_hashes = np.empty((len(terms), _SAMPLE_BATCH_SIZE), np.uint64)
    for batch_index, batch_min_hashes in enumerate(min_hashes):
        for chunk_start in range(0, len(terms), _TERM_BATCH_SIZE):
            term_slice = slice(chunk_start, chunk_start + _TERM_BATCH_SIZE)
            weighted_hashes[term_slice] = compute_weighted_hashes(
                terms[term_slice], weights[term_slice], batch_index
            )
        for doc_min_hashes, start, end in zip(batch_min_hashes, offsets, offsets[1:]):
            for chunk_start in range(start, end, _TERM_BATCH_SIZE):
                chunk_hashes = weighted_hashes.take(
                    pair_indices[
                        chunk_start : min(end, chunk_start + _TERM_BATCH_SIZE)
                    ],
                    axis=0,
                )
                np.minimum(doc_min_hashes, chunk_hashes.min(axis=0), out=doc_min_hashes)
    signatures = _mix_bits(
        np.hstack(min_hashes)[:, :samples] << 32 | np.arange(samples, dtype=np.uint64)
    )
    return to_binary_array(
        signatures.astype(_SAMPLE_TYPE).ravel(), np.arange(len(texts) + 1) * samples
    )


def compute_signatures(*texts: Column | str, samples: int = NUM_HASHES) -> Column:
    """Return an array column with one signature per text column. Hashes are reused across texts that share words."""

    def compute_row_signatures(*columns: pa.Array) -> pa.Array:
        num_cols, num_rows = len(columns), len(columns[0])
        interleaved = pa.concat_arrays(columns).take(
            np.arange(num_cols * num_rows).reshape(num_cols, num_rows).T.ravel()
        )
        signatures = pa.concat_arrays(
            [
                _compute_signature_batch(interleaved[text_slice], samples)
                for text_slice in runs(get_byte_lengths(interleaved), _CHUNK_BYTES)
            ]
        )
        return to_list_array(signatures, np.arange(num_rows + 1) * num_cols)

    return arrow_udf(compute_row_signatures, "array<binary>")(*map(utf8, texts))


def signature(text: Column | str = "text", samples: int = NUM_HASHES) -> Column:
    """Return a binary signature with 16 bits per sample. Text is ASCII-lowercased and split on ASCII whitespace.

    Identical bags of words have identical signatures. All texts that are null or have no words share one signature.
    """
    return compute_signatures(text, samples=samples)[0]


def similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two signatures, or null if either is null or their lengths differ."""
    sample_pattern = lit("." * 2 * _SAMPLE_TYPE.itemsize)
    left_samples, right_samples = (
        regexp_extract_all(F.hex(sig), sample_pattern, 0) for sig in (left, right)
    )
    num_matches = size(
        array_remove(zip_with(left_samples, right_samples, lambda x, y: x == y), False)
    )
    return when(
        length(left) == length(right),
        try_divide(num_matches * _SAMPLE_TYPE.itemsize, length(left)),
    )


def fingerprint_documents(documents: DataFrame, samples: int = NUM_HASHES) -> DataFrame:
    """Return the ``doc_id`` and ``signature`` of every row."""
    return documents.select("doc_id", signature("text", samples).alias("signature"))
