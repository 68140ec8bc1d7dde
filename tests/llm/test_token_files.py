"""Test lossless round trips through the range coder and token files. All data corruption is simulated."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, unpack_ids
from touchline.llm.files import CorruptDataError
from touchline.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from touchline.llm.token_files import (
    serialize_token_file,
    parse_token_file,
    read_token_files,
    write_token_files,
)
from touchline.llm.tokenizer import get_vocabulary_path

VOCABULARY_FILE = "byte_bpe_50k.json"
RNG = np.random.default_rng(5)
STREAMS = {
    "one id": [7],
    "one value": [200_000] * 700,
    "uniform": RNG.integers(0, 200_000, 30_000),
    "skewed": RNG.zipf(1.3, 300_001) % 50_000,
    "runs": np.repeat(RNG.integers(0, 3, 40), 90),
    "one surprise": [0] * 2000 + [9] + [0] * 50,
}


def as_ids(values) -> np.ndarray:
    return np.array(values, np.uint32)


def bits_per_id(values) -> float:
    return 32 * len(encode_block(as_ids(values)).words) / len(values)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 255, 257, None])
@pytest.mark.parametrize("name", STREAMS)
def test_block_round_trip_is_lossless(name, length):
    ids = as_ids(STREAMS[name][:length])
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_rejects_id_outside_alphabet():
    with pytest.raises(ValueError, match="below"):
        encode_block(as_ids([MAX_ALPHABET]))


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    # Bigrams rarely repeat here, so only the order-0 model can beat 16 bits per id (4,096 of 65,536 ids occur).
    assert bits_per_id(16 * rng.integers(0, 4096, 400_000)) < 14
    # The remaining streams have 16 equally frequent ids, so the baseline without context is 4 bits per id.
    assert 4 < bits_per_id(rng.integers(0, 16, 100_000)) < 4.4
    assert bits_per_id(np.cumsum(rng.integers(0, 2, 100_000)) % 16) < 1.4
    de_bruijn_sequence = [
        symbol
        for a in range(16)
        for symbol in [a, *np.ravel([(a, b) for b in range(a + 1, 16)])]
    ]
    assert bits_per_id([*de_bruijn_sequence, 0] * 390) < 1


def test_corrupt_block_fails_checksum_without_affecting_other_blocks():
    ids = as_ids(STREAMS["skewed"][:3000])
    first, second, third = parse_token_file(
        serialize_token_file(pa.array([1]), np.array([3000]), ids, block_tokens=1000)
    )[2]
    for word_index in range(0, 60, 3):
        corrupt_words = second.words ^ (
            np.arange(len(second.words)) == word_index
        ) * np.uint32(1 << 31)
        with pytest.raises(CorruptDataError, match="checksum"):
            decode_block(second._replace(words=corrupt_words))
    assert np.array_equal(decode_block(first), ids[:1000]) and np.array_equal(
        decode_block(third), ids[2000:]
    )


@pytest.mark.parametrize(
    "damage",
    [lambda b: b[:-4], lambda b: b[:9], lambda b: b[:20] + b"?" + b[21:], bytes.lower],
)
def test_rejects_corrupt_index_or_truncated_file(damage):
    content = serialize_token_file(
        pa.array([1, None]), np.array([2, 1]), as_ids([5, 2, 2])
    )
    assert parse_token_file(content)[0].to_pylist() == [1, None]
    with pytest.raises(CorruptDataError):
        parse_token_file(damage(content))


def test_documents_round_trip_in_id_order_across_files(
    spark, odd_documents, library_ids, tmp_path
):
    output_dir = write_token_files(
        odd_documents,
        get_vocabulary_path(VOCABULARY_FILE),
        2,
        tmp_path,
        file_tokens=60,
        block_tokens=50,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, library_ids(VOCABULARY_FILE, text) + [2])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows((row.doc_id, unpack_ids(row.ids)) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    files = sorted(tmp_path.glob("*.tokens"), key=lambda path: path.stat().st_size)
    assert len(files) > 8
    files[-1].write_bytes(files[-1].read_bytes()[:-40] + bytes(40))
    with pytest.raises(PythonException, match=files[-1].name):
        read_token_files(spark, output_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(
            odd_documents, get_vocabulary_path(VOCABULARY_FILE), 2, tmp_path
        )


def test_empty_input_produces_no_files(spark):
    assert read_token_files(
        spark,
        write_token_files(
            documents(spark, []), get_vocabulary_path(VOCABULARY_FILE), 2
        ),
    ).isEmpty()
