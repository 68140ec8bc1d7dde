"""Test that fragment-based tokenization matches full-text tokenization with the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS
from touchline.llm import tokenizer
from touchline.llm.tokenizer import load_tokenizer, get_vocabulary_path

BOUNDARY_FRAGMENTS = st.sampled_from(
    [*"aZé'stl1.,<| \t\n\r\x1c\x85\u00a0\u2003\u3000\u0301漢", "  ", "'ll", "'re"]
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    BOUNDARY_FRAGMENTS | BOUNDARY_FRAGMENTS | st.characters(codec="utf-8"), max_size=25
).map("".join)


def encode(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary()), end_id=2
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(name, library_ids):
    encoder = load_tokenizer(get_vocabulary_path(name))
    assert encoder.cut
    assert encode(encoder, EDGE_CASE_TEXTS) == [
        library_ids(name, text) + [2] for text in EDGE_CASE_TEXTS
    ]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        assert encode(encoder, texts) == [
            library_ids(name, text) + [2] for text in texts
        ]

    assert_matches_reference()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    encoder = load_tokenizer(str(tmp_path / "prefixing.json"))
    assert not encoder.cut
    assert encode(encoder, ["one, two."]) == [
        prefix_tokenizer.encode("one, two.").ids + [2]
    ]


def test_fragment_cache_is_bounded(monkeypatch, library_ids):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED", 5)
    encoder = load_tokenizer(get_vocabulary_path("byte_bpe_50k.json"))
    for i in range(20):
        assert encode(encoder, [f"item {i}"]) == [
            library_ids("byte_bpe_50k.json", f"item {i}") + [2]
        ]
    assert len(encoder.remembered) <= 7
