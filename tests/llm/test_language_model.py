"""Test lattice sums against exhaustive segmentation, and the word model against a count-based reference."""

from collections import Counter
from math import exp, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, tokenize_words
from tests.support.compare import collect_sorted_rows
from touchline.llm.language_model import score_documents
from touchline.llm.lattice import Lattice, Vocabulary, read_piece_scores
from touchline.llm.tokenizer import get_vocabulary_path

SMALL_VOCABULARY = Vocabulary(
    {
        " ": -2,
        "a": -1,
        "b": -2,
        "ab": -1,
        " a": -3,
        " ab": -4,
        "bab": -2,
        "é": -3,
        "a b": -1,
        "aé": -5,
    }
)
WORDS = ["a", "ab", "abab", "bababab", "aéb", "zé", "a" * 9]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(read_piece_scores(get_vocabulary_path("piece_bpe_32k.model")))


def enumerate_segmentations(suffix: bytes) -> list[tuple[int, ...]]:
    matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces)
        if suffix.startswith(piece)
    ]
    return (
        [
            (piece_id, *tail)
            for piece_id, piece in matches
            for tail in enumerate_segmentations(suffix[len(piece) :])
        ]
        if suffix
        else [()]
    )


def chance_of(spelling: tuple[int, ...]) -> float:
    return prod(
        exp(SMALL_VOCABULARY.log_probabilities[piece_id]) for piece_id in spelling
    )


def build_lattice(vocabulary: Vocabulary, words: list[str]) -> Lattice:
    return Lattice(vocabulary, pa.array([word.encode() for word in words]))


def test_forward_algorithm_sums_all_segmentations():
    expected = [
        sum(map(chance_of, enumerate_segmentations(f" {word}".encode())))
        for word in WORDS
    ]
    np.testing.assert_allclose(
        np.exp(
            build_lattice(SMALL_VOCABULARY, WORDS).log_likelihoods(
                SMALL_VOCABULARY.log_probabilities
            )
        ),
        expected,
    )


def test_expected_counts_weight_segmentations_by_probability():
    expected = np.zeros(len(SMALL_VOCABULARY.pieces))
    for occurrences, word in enumerate(WORDS, 1):
        segmentations = enumerate_segmentations(f" {word}".encode())
        for segmentation in segmentations:
            np.add.at(
                expected,
                list(segmentation),
                occurrences
                * chance_of(segmentation)
                / sum(map(chance_of, segmentations)),
            )
    counts = build_lattice(SMALL_VOCABULARY, WORDS).expected_counts(
        SMALL_VOCABULARY.log_probabilities, np.arange(1, len(WORDS) + 1)
    )
    np.testing.assert_allclose(counts, expected)


def test_piece_probabilities_preserve_merge_rank_order(vocabulary):
    probs = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probabilities)))
    assert (
        sum(probs.values()) == pytest.approx(1)
        and probs[b" the"] > probs[b" house"] > probs[b"\xff"] > 0
    )


@pytest.mark.parametrize("frequent_words", [0, 30, 10**6])
def test_edge_case_scores_match_reference_for_any_frequent_word_limit(
    odd_documents, frequent_words
):
    train_texts = [
        text
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id is not None and doc_id % 2 == 0
    ]
    counts = Counter(
        token for text in train_texts for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    eos_prob = (len(train_texts) + 1) / (counts.total() + 2)
    distinct_words = list(
        {word for _, text in EDGE_CASE_ROWS for word in tokenize_words(text)}
    )
    word_log_probs = dict(
        zip(
            distinct_words,
            build_lattice(SMALL_VOCABULARY, distinct_words).log_likelihoods(
                SMALL_VOCABULARY.log_probabilities
            )
            / np.log(10),
        )
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        tokens = [*tokenize_words(text), None]
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
        )
        lattice_score = sum(
            word_log_probs[word] + log10(1 - eos_prob) for word in tokens[:-1]
        ) + log10(eos_prob)
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                base_score,
                lattice_score,
            )
        )
    scores_df = score_documents(
        odd_documents,
        SMALL_VOCABULARY,
        col("doc_id") % 2 == 0,
        frequent_words=frequent_words,
    )
    actual = collect_sorted_rows(scores_df.drop("score"))
    assert [row[:4] for row in actual] == [row[:4] for row in sort_rows(expected)]
    np.testing.assert_allclose(
        [row[4:] for row in actual],
        [row[4:] for row in sort_rows(expected)],
        rtol=1e-10,
    )


def test_training_increases_likelihood_of_held_out_in_domain_text(spark, vocabulary):
    rows = [
        *((n, prose(n, 300)) for n in range(100)),
        (100, prose(100, 300)),
        (101, prose(100, 300)[::-1]),
    ]
    scores_df = score_documents(
        documents(spark, rows), vocabulary, col("doc_id") < 100, prior_pieces=1000
    )
    in_domain_row, reversed_row = (
        scores_df.where("doc_id >= 100").orderBy("doc_id").collect()
    )
    assert 0 > in_domain_row.score > 0.8 * in_domain_row.vocabulary_score
    assert in_domain_row.score > 0.8 * reversed_row.score


def test_empty_training_set_falls_back_to_vocabulary_score(odd_documents, no_documents):
    for row in score_documents(odd_documents, SMALL_VOCABULARY, lit(False)).collect():
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
        assert row.score == pytest.approx(row.vocabulary_score)
    assert score_documents(no_documents, SMALL_VOCABULARY).isEmpty()
