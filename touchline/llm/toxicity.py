"""Toxicity scoring with a logistic model over length-normalized matches against a weighted lexicon."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from touchline.llm.buffers import split_batches
from touchline.llm.fitting import minimize_adam, sigmoid
from touchline.llm.frames import labelled_sample, map_texts, share
from touchline.llm.lexicon import Matcher, normalize_words, build_patterns
from touchline.runtime import materialize

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 20_000
LEXICON_ENTRIES = 5000

# Common English insults that seed the lexicon, and harmless phrases that contain one of them.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "cretin*",
    "disgusting",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecil*",
    "kill yourself",
    "loser",
    "losers",
    "moron*",
    "pathetic",
    "piece of shit",
    "scum",
    "scumbag*",
    "stupid*",
    "trash",
    "worthless",
)
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can*",
    "trash collection",
    "winners and losers",
)

# Added to each text's word count so that a single incidental match does not flag a short text as toxic.
_PADDING_WORDS = 100
_STEM_LENGTHS = range(3, 9)
_MAX_ENTRY_CHARACTERS = 40
_SEED_WEIGHT, _START_BIAS = 5.0, -4.0
_RIDGE, _SPARSITY = 0.001, 0.01
# Minimum density for a pattern found in only one toxic text to qualify as a candidate.
_SINGLE_MATCH_DENSITY = 1.0


def _compute_length_norm(word_count: int) -> float:
    """Return the length normalization factor. The square root limits how far long clean passages dilute abuse."""
    return (_PADDING_WORDS / (word_count + _PADDING_WORDS)) ** 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon model with per-pattern weights (see ``lexicon.build_patterns``), exception patterns and a bias."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    bias: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null and empty texts match nothing and get the lowest score."""
        lexicon = share(
            spark,
            (
                Matcher(list(self.weights), self.exceptions),
                list(self.weights.values()),
                self.bias,
            ),
        )

        def score_batch(texts: pa.Array) -> np.ndarray:
            (matcher, weights, bias), densities = lexicon.value, []
            for words in _normalize_texts(texts):
                total_weight = sum(
                    weights[index] * count
                    for index, count in matcher.count(words).items()
                )
                densities.append(total_weight * _compute_length_norm(len(words)))
            return sigmoid(bias + np.array(densities))

        return map_texts(score_batch, text, "double")


def _normalize_texts(texts: pa.Array) -> Iterator[list[str]]:
    return (
        normalize_words(text.decode(errors="replace")) for text in texts.to_pylist()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        doc_freqs, exposure = Counter(), Counter()
        for words in _normalize_texts(batch["text"]):
            term_freqs = Counter()
            for word, count in Counter(words).items():
                stems = [
                    f" {word[:length]}"
                    for length in _STEM_LENGTHS
                    if length < len(word)
                ]
                for pattern in stems + [f" {word} "] * (
                    len(word) <= _MAX_ENTRY_CHARACTERS
                ):
                    term_freqs[pattern] += count
            doc_freqs.update(term_freqs.keys())
            exposure.update(
                {
                    pattern: min(1.0, count * _compute_length_norm(len(words)))
                    for pattern, count in term_freqs.items()
                }
            )
        if doc_freqs:
            counts = {
                "toxic": list(doc_freqs.values()),
                "exposure": [exposure[pattern] for pattern in doc_freqs],
            }
            yield pa.record_batch({"pattern": list(doc_freqs), **counts})


def _extract_match_features(
    sample: DataFrame, patterns: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    """Return each text's ``label``, matched pattern indices (``entries``) and match ``densities``."""
    matcher = share(sample.sparkSession, Matcher(patterns, exceptions))

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            matches = [
                (matcher.value.count(words), _compute_length_norm(len(words)))
                for words in _normalize_texts(batch["text"])
            ]
            entries = pa.array(
                [list(counts) for counts, _ in matches], pa.list_(pa.int32())
            )
            densities = [
                [count * scale for count in counts.values()]
                for counts, scale in matches
            ]
            columns = {
                "entries": entries,
                "densities": pa.array(densities, pa.list_(pa.float32())),
            }
            yield pa.record_batch({"label": batch["label"], **columns})

    return sample.mapInArrow(
        match_batches, "label int, entries array<int>, densities array<float>"
    )


def _select_candidate_terms(
    sample: DataFrame, exceptions: Sequence[str], max_terms: int
) -> list[str]:
    """Select the top words and stems by total density in toxic texts, among those in more toxic than clean texts."""
    schema = "pattern string, toxic bigint, exposure double"
    by_pattern = (
        sample.where("label = 1")
        .mapInArrow(_count_document_frequencies, schema)
        .groupBy("pattern")
    )
    totals = by_pattern.agg(
        F.sum("toxic").alias("toxic"), F.round(F.sum("exposure"), 6).alias("exposure")
    )
    supported = totals.where(
        (col("toxic") > 1) | (col("exposure") >= _SINGLE_MATCH_DENSITY)
    )
    candidates = (
        supported.orderBy(desc("exposure"), "pattern").limit(10 * max_terms).toArrow()
    )
    patterns = candidates["pattern"].to_pylist()
    clean_matches = _extract_match_features(
        sample.where("label = 0"), patterns, exceptions
    ).select(explode("entries").alias("entry"))
    clean_counts = dict(clean_matches.groupBy("entry").count().collect())
    selected = (
        index
        for index, toxic_count in enumerate(candidates["toxic"].to_pylist())
        if toxic_count > clean_counts.get(index, 0)
    )
    return [patterns[index] for index in selected][:max_terms]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    exception_phrases: Sequence[str] = EXCEPTION_PHRASES,
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_new_terms: int = LEXICON_ENTRIES,
) -> ToxicityModel:
    """Extend the seed lexicon and fit weights on at most ``sample_documents`` labelled texts (``label`` 1 is toxic).

    Adds up to ``max_new_terms`` words and stems in any language. Weights are fitted jointly and are sparse and
    non-negative, so words that merely co-occur with insults get zero weight. Returns the seed lexicon if there are
    no labels.
    """
    sample = materialize(labelled_sample(documents, labels, sample_documents))
    seeds = set(build_patterns(*seed_terms))
    exceptions = tuple(build_patterns(*exception_phrases))
    patterns = sorted(
        seeds.union(_select_candidate_terms(sample, exceptions, max_new_terms))
    )
    features = (
        _extract_match_features(sample, patterns, exceptions).toArrow().combine_chunks()
    )
    initial_weights = np.array(
        [_SEED_WEIGHT * (pattern in seeds) for pattern in patterns] + [_START_BIAS]
    )
    *weights, bias = (
        _fit_weights(features, initial_weights)
        if features.num_rows
        else initial_weights
    ).tolist()
    return ToxicityModel(
        {pattern: weight for pattern, weight in zip(patterns, weights) if weight},
        exceptions,
        bias,
    )


def _fit_weights(features: pa.Table, initial_weights: np.ndarray) -> np.ndarray:
    """Fit a logistic regression regularized toward ``initial_weights``, whose last element is the bias."""
    labels = features["label"].to_numpy()
    entry_lists = features["entries"].chunk(0)
    row_indices = entry_lists.value_parent_indices().to_numpy()
    entries = entry_lists.flatten().to_numpy()
    densities = features["densities"].chunk(0).flatten().to_numpy()
    is_pattern_weight = np.arange(len(initial_weights)) < len(initial_weights) - 1

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(row_indices, weights[entries] * densities, len(labels))
            )
            - labels
        )
        loss_gradient = np.append(
            np.bincount(
                entries, errors[row_indices] * densities, len(initial_weights) - 1
            ),
            errors.sum(),
        )
        return (
            loss_gradient
            + _RIDGE * (weights - initial_weights)
            + _SPARSITY * (is_pattern_weight & (initial_weights == 0))
        )

    return minimize_adam(
        compute_gradient,
        initial_weights,
        steps=400,
        rate=0.2,
        floor=np.where(is_pattern_weight, 0, -np.inf),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of each document."""
    return documents.select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return documents.where(model.score(documents.sparkSession) < threshold)
