"""Pack documents into fixed-length training sequences using best-fit decreasing bin packing."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from touchline.functions.text import column
from touchline.llm.buffers import to_binary_array, sizes_to_offsets, split_batches
from touchline.llm.frames import share, get_shuffle_partitions, select_text_columns
from touchline.llm.tokenizer import load_tokenizer
from touchline.runtime import materialize

SEQUENCE_TOKENS = 2048
SHARD_PIECES = 100_000


class OpenBins:
    """Open bins indexed by remaining capacity, with a segment tree that finds the best fit in logarithmic time.

    Leaf ``r`` is set if some bin has exactly ``r`` capacity left. An internal node is set if any leaf below it is.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.first_leaf = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.first_leaf)
        self.bins_with_room: dict[int, list[int]] = {}
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it, or to a new bin. Return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}."
            )
        remaining = self._tightest(length)
        if remaining is None:
            remaining, bin_id = self.capacity, self.opened
            self.opened += 1
        else:
            bin_id = self.bins_with_room[remaining].pop()
            self._mark(remaining, bool(self.bins_with_room[remaining]))
        if remaining > length:
            self.bins_with_room.setdefault(remaining - length, []).append(bin_id)
            self._mark(remaining - length, True)
        return bin_id, self.capacity - remaining

    def _tightest(self, length: int) -> int | None:
        tree, node = self.tree, self.first_leaf + length
        if tree[node]:
            return length
        while node > 1 and (node & 1 or not tree[node + 1]):
            node >>= 1
        if node == 1:
            return None
        node += 1
        while node < self.first_leaf:
            node = 2 * node + (not tree[2 * node])
        return node - self.first_leaf

    def _mark(self, remaining: int, is_set: bool) -> None:
        tree = self.tree
        node = self.first_leaf + remaining
        while node and tree[node] != is_set:
            tree[node] = is_set
            is_set = is_set or tree[node ^ 1]
            node >>= 1


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (binary,
    little-endian 32-bit). Null or empty text yields one piece containing only ``end_id``. Rows are not deduplicated.
    """
    tokenizer_bc = share(documents.sparkSession, load_tokenizer(tokenizer_path))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(row_indices))
                - sizes_to_offsets(piece_counts)[row_indices]
            )
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds),
                }
            )

    return select_text_columns(documents).mapInArrow(
        tokenize_and_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Pieces are hashed into shards of about ``shard_pieces`` regardless of source or length, so each shard has the
    corpus's length distribution and packs nearly as tightly as a global packing. Each shard is streamed longest first,
    with ties broken by ``doc_id`` and ``piece``. Other columns pass through; drop ``ids`` first to avoid shuffling it.
    """
    row = struct(*map(column, pieces.drop("sequence_id", "offset").columns))
    numbered = materialize(
        pieces.select(row.alias("row"), monotonically_increasing_id().alias("number"))
    )
    num_shards = max(1, ceil(numbered.count() / shard_pieces))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard, bins = shard, OpenBins(capacity)
                bin_id, offset = bins.place(length)
                assignments.append((bin_id * num_shards + shard, offset))
            sequence_ids, offsets = np.array(assignments, np.int64).T
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    sharded = numbered.select(
        "row", pmod(xxhash64("number"), lit(num_shards)).alias("shard")
    )
    ordered = sharded.repartition(
        min(num_shards, get_shuffle_partitions(pieces.sparkSession)), "shard"
    ).sortWithinPartitions("shard", desc("row.length"), "row.doc_id", "row.piece")
    schema = (
        numbered.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return ordered.mapInArrow(pack_shards, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    sequences = grouped.select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")
