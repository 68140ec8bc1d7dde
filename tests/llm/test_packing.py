"""Test sequence packing against a linear-scan best-fit search and the reference tokenizer's ids."""

import random
from math import ceil

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, unpack_ids
from tests.support.compare import collect_sorted_rows
from touchline.llm.packing import (
    OpenBins,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from touchline.llm.tokenizer import get_vocabulary_path

VOCABULARY_FILE = "word_bpe_49k.json"


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_place_selects_best_fit_bin(capacity):
    rng, bins, bin_loads = random.Random(capacity), OpenBins(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(600)):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        bin_id, offset = bins.place(length)
        bin_loads += [0] * (bin_id == len(bin_loads))
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length


@pytest.mark.parametrize("length", [0, 9])
def test_place_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        OpenBins(8).place(length)


def test_all_tokens_are_packed_without_gaps(odd_documents, library_ids):
    packed_df = pack_pieces(
        chunk_documents(
            odd_documents, get_vocabulary_path(VOCABULARY_FILE), 0, capacity=81
        ),
        81,
        300,
    )
    chunks = packed_df.collect()
    expected = [
        (
            doc_id,
            start // 81,
            start,
            len(ids[start : start + 81]),
            ids[start : start + 81],
        )
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [library_ids(VOCABULARY_FILE, text) + [0]]
        for start in range(0, len(ids), 81)
    ]
    assert sort_rows(
        (*chunk[:4], unpack_ids(chunk.ids)) for chunk in chunks
    ) == sort_rows(expected)
    sequences = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 81
    assert sum(map(len, sequences.values())) == sum(chunk.length for chunk in chunks)
    for chunk in chunks:
        assert sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ] == unpack_ids(chunk.ids)


def test_sharded_packing_is_near_optimal_when_all_rows_share_an_id(spark):
    length_expr = "pmod(hash(id), 300) + 1"
    chunks_df = spark.range(20_000).selectExpr(
        "7L doc_id", "0 piece", f"{length_expr} length", "'old' offset", "id shard"
    )
    packed_pdf = pack_pieces(chunks_df, 512, shard_pieces=2500).toPandas()
    assert sorted(packed_pdf.shard) == list(range(20_000))
    assert packed_pdf.groupby("sequence_id").length.sum().max() <= 512
    assert packed_pdf.sequence_id.nunique() <= 1.003 * ceil(
        packed_pdf.length.sum() / 512
    )
    assert packed_pdf.groupby(packed_pdf.sequence_id % 8).size().max() < 3000


def test_packs_longest_chunks_first_and_breaks_ties_by_id(spark):
    chunks_df = spark.createDataFrame(
        [(3, 0, 4), (2, 0, 4), (1, 0, 6), (4, 0, 3)],
        "doc_id long, piece int, length long",
    )
    placements = collect_sorted_rows(
        pack_pieces(chunks_df, 10), "doc_id", "sequence_id", "offset"
    )
    assert placements == [(1, 0, 0), (2, 0, 6), (3, 1, 0), (4, 1, 4)]


def test_empty_input_produces_no_sequences(no_documents):
    assert assemble_sequences(
        pack_pieces(
            chunk_documents(no_documents, get_vocabulary_path(VOCABULARY_FILE), 0)
        )
    ).isEmpty()
