"""Tests for normalization, matching and held-out accuracy. All insults, plain and obfuscated, are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, labels, prose
from tests.support.compare import collect_sorted_rows
from touchline.llm.lexicon import Matcher, normalize_words, build_patterns
from touchline.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity

SYNTHETIC_TOXIC_WORDS = [
    "grolf",
    "snarg",
    *(f"blorp{ending}" for ending in "a e o u an en ig us ot ak".split()),
]


@pytest.fixture(scope="module")
def seed_model(spark, no_documents):
    return fit_toxicity(no_documents, labels(spark, []))


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT LOSER",
        "1d10t l0$3r",
        "іdіоt 1οѕеr",
        "ｉｄｉｏｔ 𝐥𝐨𝐬𝐞𝐫",
        "id\u200biot, lo\u00adser!!",
        "id!ot$$$ loser",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert normalize_words(disguised) == normalize_words("idiot loser")


def test_numbers_and_accents_are_not_treated_as_obfuscation():
    assert normalize_words("room 455, 7357") == ["room", "#", "#"]
    assert normalize_words("côté") != normalize_words("cote")


def test_matcher_counts_agree_with_regex_search():
    rng = random.Random(1)
    patterns = build_patterns("a", "ab*", "b a", "a a", "b ab*", "ba")
    for _ in range(200):
        words = rng.choices(["a", "b", "ab", "ba", "abb"], k=rng.randint(0, 12))
        text = f" {' '.join(words)} "
        regexes = [
            pattern if pattern.endswith(" ") else pattern + r"\S"
            for pattern in patterns
        ]
        matched_ids = (
            index
            for index, regex in enumerate(regexes)
            for _ in re.finditer(f"(?={regex})", text)
        )
        assert Matcher(patterns, []).count(words) == Counter(matched_ids)
    assert not Matcher([], []).count(["a"])


def test_exception_phrases_suppress_only_contained_matches():
    matcher = Matcher(
        build_patterns("trash"), build_patterns("trash can*", "take out the trash")
    )
    assert matcher.count(
        normalize_words("Take out the TRASH, you trash; mind the trash cans. Trashy.")
    ) == {0: 1}


def test_score_is_normalized_by_document_length(spark, seed_model):
    insult = "you stup1d, worthless cl0wn"
    filler = prose(1, 5000)
    texts = [
        insult,
        f"{filler} {insult}",
        f"{filler} {f'{insult} ' * 50}",
        "a circus clown saw pond scum in a trash can",
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(documents(spark, enumerate(texts)), seed_model)
        )
    ]
    assert [score >= THRESHOLD for score in scores] == [True, False, True, False]


def test_learns_new_toxic_words_without_flagging_cooccurring_words(spark):
    def make_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        words = prose(doc_id, rng.randint(20, 300)).split()
        for _ in range((2 + len(words) // 70) * (doc_id % 6 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(SYNTHETIC_TOXIC_WORDS))
        return " ".join(words)

    # Many near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    rows = [
        *((n, make_text(n)) for n in range(900)),
        *((6 * n, f"{make_text(0)} copy{n}") for n in range(200, 400)),
    ]
    train_labels = [(n, int(n % 6 == 0)) for n, _ in rows if not 600 <= n < 900]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (6, 0), (99_999, 1)]
    model = fit_toxicity(
        documents(spark, rows), labels(spark, train_labels + edge_case_labels)
    )
    benign_text = " ".join(
        word for word in make_text(0).split() if word not in SYNTHETIC_TOXIC_WORDS
    )
    scores = dict(
        collect_sorted_rows(
            score_toxicity(documents(spark, [*rows[600:900], (1, benign_text)]), model)
        )
    )
    assert scores[1] < THRESHOLD
    assert sum((score >= THRESHOLD) != (n % 6 == 0) for n, score in scores.items()) <= 2


def test_drop_toxic_preserves_edge_case_rows_and_columns(
    spark, odd_documents, no_documents, seed_model
):
    clean_df = drop_toxic(
        documents(
            spark, [*EDGE_CASE_ROWS, *[(7, "pathetic moron, disgusting scum")] * 2]
        ),
        seed_model,
    )
    assert clean_df.columns == odd_documents.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(EDGE_CASE_ROWS)
    assert score_toxicity(no_documents, seed_model).isEmpty()


def test_fit_handles_edge_case_rows(spark, odd_documents):
    model = fit_toxicity(
        odd_documents,
        labels(spark, [(n, n % 2) for n in range(60)]),
        sample_documents=40,
    )
    scores = [
        score for _, score in collect_sorted_rows(score_toxicity(odd_documents, model))
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
