"""Test that the signature collision rate approximates weighted Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, prose, tokenize_words
from tests.support.compare import collect_sorted_rows
from touchline.llm.fingerprints import (
    NUM_HASHES,
    compute_weighted_hashes,
    fingerprint_documents,
    signature,
    similarity,
)


def weighted_jaccard(left: str, right: str) -> float:
    left_counts = Counter(tokenize_words(left))
    right_counts = Counter(tokenize_words(right))
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_estimates_weighted_jaccard(spark):
    pairs = [
        ("a b c", "C b A"),
        ("a b c", "d e f"),
        ("a", "a " * 10),
        ("a a a b", "a b b b"),
        ("x " * 5000 + "y", "x " * 1000 + "y " * 1000),
        (prose(1, 400), prose(1, 400) + " " + prose(2, 400)),
        (prose(3, 3000), prose(4, 3000)),
        ("a", ""),
    ]
    df = spark.createDataFrame(pairs, "left string, right string").coalesce(2)
    similarity_col = similarity(signature("left", 4000), signature("right", 4000))
    for left, right, estimate in df.select("left", "right", similarity_col).collect():
        assert estimate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_consistent_sampling_supports_fractional_weights():
    terms = np.arange(1, 31, dtype=np.uint64) ** 9
    rng = np.random.default_rng(0)
    left_weights, right_weights = rng.uniform(0.01, 3, (2, 30))
    min_hashes = np.array(
        [
            [
                compute_weighted_hashes(terms, weights, group).min(axis=0)
                for group in range(600)
            ]
            for weights in (left_weights, right_weights)
        ]
    )
    expected = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert np.mean(min_hashes[0] == min_hashes[1]) == pytest.approx(expected, abs=0.012)


def test_signature_depends_only_on_bag_of_words(odd_documents):
    single_partition, multi_partition = (
        collect_sorted_rows(odd_documents.repartition(n).select("text", signature()))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == len(
        EDGE_CASE_ROWS
    )
    bag_signatures = {
        (frozenset(Counter(tokenize_words(text)).items()), bytes(sig))
        for text, sig in single_partition
    }
    assert (
        len(bag_signatures)
        == len({bag for bag, _ in bag_signatures})
        == len({sig for _, sig in bag_signatures})
    )
    assert {len(sig) for _, sig in bag_signatures} == {2 * NUM_HASHES}


def test_similarity_is_null_for_null_or_different_length_signatures(spark):
    null_sig = lit(None).cast("binary")
    short_sig = lit(b"ab")
    result_df = spark.range(1).select(
        similarity(null_sig, short_sig), similarity(short_sig, lit(b"abcd"))
    )
    assert collect_sorted_rows(result_df) == [(None, None)]


def test_empty_input_produces_no_signatures(no_documents):
    assert fingerprint_documents(no_documents).isEmpty()
