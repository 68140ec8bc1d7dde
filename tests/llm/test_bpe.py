"""Test distinct-word BPE encoding against full-text encoding with tiktoken, and check lossless round trips."""

import pytest
import tiktoken
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, unpack_ids
from tests.support.compare import collect_sorted_rows
from touchline.llm.bpe import SPLIT_PATTERN, Ranks, decode_documents, encode_documents
from touchline.llm.tokenizer import get_vocabulary_path


@pytest.fixture(scope="module")
def ranks() -> Ranks:
    return Ranks.read(get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize(
    "name, pattern, block_bytes",
    [
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN, 2**25),
        ("byte_bpe_50k.tiktoken", SPLIT_PATTERN, 1),
        ("byte_bpe_multi_50k.tiktoken", r"\s*\S{1,12}|\s+", 2**25),
    ],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, odd_documents, name, pattern, block_bytes
):
    ranks = Ranks.read(get_vocabulary_path(name))
    reference = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks.ids, special_tokens={}
    )
    result_df = decode_documents(
        encode_documents(odd_documents, ranks, pattern, block_bytes),
        ranks.token_table(spark),
    )
    actual = [
        (row.doc_id, row.n_tokens, unpack_ids(row.ids), row.decoded.decode())
        for row in result_df.collect()
    ]
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, len(ids), ids, text) for doc_id, ids, text in expected
    )


def test_invalid_utf8_becomes_replacement_characters(spark, ranks):
    # Synthetic text containing an invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ab \xff cd").cast("string").alias("text")
    )
    result_df = decode_documents(
        encode_documents(corrupt_df, ranks), ranks.token_table(spark)
    )
    assert result_df.first().decoded.decode() == "ab \ufffd cd"


def test_decoding_preserves_nulls_and_rejects_unknown_ids(spark, ranks):
    def decode_ids(ids: bytes | None) -> list[tuple]:
        df = spark.range(1).select(
            lit(ids).cast("binary").alias("ids"), lit("old").alias("decoded")
        )
        return collect_sorted_rows(
            decode_documents(df, ranks.token_table(spark)), "decoded"
        )

    assert decode_ids(None) == [(None,)]
    with pytest.raises(PythonException, match="Id 50256 is not"):
        decode_ids((50256).to_bytes(4, "little"))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_produces_no_tokens(spark, ranks, rows):
    assert collect_sorted_rows(encode_documents(documents(spark, rows), ranks)) == [
        (doc_id, 0, b"") for doc_id, _ in rows
    ]
