"""Test CRF marginals against exhaustive enumeration, and check held-out accuracy. The low-quality text is synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose, tokenize_words
from tests.support.compare import collect_sorted_rows
from touchline.llm.crf import LinearChainCRF, fit_crf
from touchline.llm.quality import (
    THRESHOLD,
    drop_low_quality,
    fit_quality,
    label_lines,
    score_quality,
)

WORD_CORRUPTIONS = [
    lambda word: word.upper() + "!!",
    "{}###".format,
    "{} |".format,
    ("{0} " * 6).format,
]


def junk(seed: int, words: int) -> str:
    return "\n".join(
        " ".join(map(WORD_CORRUPTIONS[seed // 4 % 4], line.split()))
        for line in prose(seed, words).split("\n")
    )


def make_text(doc_id: int) -> str:
    return (junk if doc_id % 4 == 0 else prose)(doc_id, 20 + doc_id % 200)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)]
    return fit_quality(
        documents(spark, rows),
        labels(spark, [(doc_id, int(doc_id % 4 != 0)) for doc_id, _ in rows]),
    )


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 7, 10])
    crf = LinearChainCRF(rng.normal(size=3), 0.3, rng.normal(size=(2, 2)))
    features = rng.normal(size=(10, 3))
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        labellings = np.array(list(product([0, 1], repeat=end - start)), int)
        emission_scores = labellings @ (features[start:end] @ crf.weights + crf.bias)
        weights = np.exp(
            emission_scores
            + crf.transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    np.testing.assert_allclose(crf.marginals(features, offsets), expected)


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    y_true = np.repeat(np.arange(200) % 2, 5)
    features = (2.0 * y_true - 1) * np.tile([1, 0, 0, 0, 1], 200)
    crf = fit_crf(features[:, None], y_true, np.arange(0, 1001, 5))
    assert (
        np.abs(crf.marginals(features[:, None], np.arange(0, 1001, 5)) - y_true).max()
        < 0.1
    )


def test_classifies_held_out_documents_accurately(spark, model):
    scores = collect_sorted_rows(
        score_quality(
            documents(spark, [(n, make_text(n)) for n in range(400, 700)]), model
        )
    )
    assert (
        sum((score >= THRESHOLD) != (doc_id % 4 != 0) for doc_id, score in scores) <= 2
    )


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = prose(1000, 3000) + "\n"
    bad_text = junk(1000, 1000)
    df = documents(spark, [(1, good_text + bad_text)])
    lines_pdf = label_lines(df, model).toPandas()
    line_texts = [
        (good_text + bad_text).encode()[start : start + length].decode()
        for start, length in zip(lines_pdf.start, lines_pdf.length)
    ]
    assert line_texts == (good_text + bad_text).split("\n")
    assert (
        (lines_pdf.p_good > 0.5) == (lines_pdf.start < len(good_text.encode()))
    ).mean() > 0.98
    assert score_quality(df, model).first().score == pytest.approx(
        np.average(lines_pdf.p_good, weights=lines_pdf.length)
    )


def test_scores_edge_case_rows_and_drops_blank_documents(
    odd_documents, no_documents, model
):
    scored_rows = odd_documents.select("text", model.score()).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and len(set(scored_rows)) == len(
        {text for _, text in EDGE_CASE_ROWS}
    )
    assert all(
        0 <= score <= 1 if tokenize_words(text) else score == 0
        for text, score in scored_rows
    )
    filtered_df = drop_low_quality(odd_documents, model)
    assert filtered_df.columns == odd_documents.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        text for text, score in scored_rows if score >= THRESHOLD
    )
    assert (
        score_quality(no_documents, model).isEmpty()
        and label_lines(no_documents, model).isEmpty()
    )


def test_training_handles_edge_case_rows_and_missing_labels(spark, odd_documents):
    unlabelled_model = fit_quality(odd_documents, labels(spark, [(None, 1), (3, None)]))
    assert {
        score
        for _, score in collect_sorted_rows(
            score_quality(odd_documents, unlabelled_model)
        )
    } == {0, 0.5}
    labelled_model = fit_quality(
        odd_documents, labels(spark, [(n, n % 2) for n in range(60)])
    )
    assert np.isfinite(labelled_model.chain.weights).all()
