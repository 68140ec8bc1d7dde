"""Byte-level BPE encoding and decoding for a corpus, with each distinct word encoded only once.

1. Split texts into pre-tokens ("words"). Dictionary-encode each block of texts, assigning every distinct word an
   index (``slot``), and write the sequence of slots (the block's layout) to the shared folder.
2. Shuffle by word, with one row per word and block regardless of frequency.
3. Encode each distinct word and join its token ids to all its rows.
4. Shuffle the token ids back by block and reassemble the documents from the layout.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when
from xxhash import xxh64_intdigest

from touchline.llm.buffers import (
    CHUNK_BYTES,
    to_binary_array,
    factorize,
    flatten_binary,
    sizes_to_offsets,
    split_batches,
    runs,
    get_byte_lengths,
)
from touchline.llm.files import read_part, write_atomic
from touchline.llm.frames import (
    ensure_deterministic,
    share,
    get_shuffle_partitions,
    select_text_columns,
)
from touchline.llm.tokenizer import ID_TYPE, split_into_fragments, is_split_invariant
from touchline.runtime import new_work_folder

# Standard byte-level BPE pre-tokenization: English contractions, then runs of letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 32 * 2**20
MAX_TOKENS = 2**22

_FRAGMENT_BATCH_SIZE = 20_000
# Store each byte plane of the slots in its own column, because the high bytes are mostly zero and compress very well.
_LAYOUT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **{f"byte_{i}": pa.binary() for i in range(ID_TYPE.itemsize)},
    }
)


@dataclass(frozen=True)
class Ranks:
    """A BPE vocabulary mapping each token to its id, which is also its merge rank."""

    ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    @property
    def narrow_type(self) -> np.dtype:
        """The smallest dtype that fits every token id, used when shuffling ids."""
        return np.min_scalar_type(max(self.ids.values()))

    @cached_property
    def merger(self) -> tiktoken.Encoding:
        """An encoder that applies BPE merges to a single word without splitting it further."""
        return tiktoken.Encoding(
            "words", pat_str=r"(?s).+", mergeable_ranks=self.ids, special_tokens={}
        )

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return the ``id`` and ``bytes`` of every token as a DataFrame."""
        return spark.createDataFrame(
            pa.table({"id": list(self.ids.values()), "bytes": list(self.ids)})
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in split_batches(batches, "text", min(CHUNK_BYTES, block_bytes)):
        block.append(batch)
        size += batch.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _dictionary_encode_block(
    block: list[pa.RecordBatch],
    pretokenize: Callable[[str], list[str]],
    use_fragments: bool,
) -> tuple[pa.Array, pa.Buffer]:
    """Return a block's distinct words, most frequent first, and its layout: the texts as indices into those words.

    The regex runs once per distinct fragment instead of over the full text. Empties ``block`` in place.
    """
    batch_metadata, dict_arrays = [], []
    while block:
        batch = block.pop(0)
        fragments, fragment_offsets = (
            split_into_fragments(batch["text"])
            if use_fragments
            else (batch["text"], np.arange(batch.num_rows + 1))
        )
        batch_metadata.append((batch["doc_id"].to_pylist(), fragment_offsets))
        dict_arrays.append(fragments.dictionary_encode())
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    unique_fragments = dict_arrays[0].dictionary
    word_batches = []
    for start in range(0, len(unique_fragments) + 1, _FRAGMENT_BATCH_SIZE):
        fragment_batch = unique_fragments.slice(start, _FRAGMENT_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        )
        word_batches.append(
            pa.array(
                [
                    pretokenize(fragment.decode(errors="replace"))
                    for fragment in fragment_batch
                ],
                pa.list_(pa.string()),
            )
        )
    fragment_words = pa.concat_arrays(word_batches)
    slots, words = factorize(fragment_words.values)
    fragment_counts = sum(
        np.bincount(chunk.indices.to_numpy(), minlength=len(unique_fragments))
        for chunk in dict_arrays
    )
    order = np.argsort(
        -np.bincount(
            slots, fragment_counts[fragment_words.value_parent_indices().to_numpy()]
        ),
        kind="stable",
    )
    fragment_slots = to_binary_array(
        np.argsort(order).astype(ID_TYPE)[slots], fragment_words.offsets.to_numpy()
    )

    layout = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(layout, _LAYOUT_SCHEMA, options=options) as stream:
        for (doc_ids, fragment_offsets), chunk in zip(batch_metadata, dict_arrays):
            slot_sequence, offsets = flatten_binary(
                fragment_slots.take(chunk.indices), ID_TYPE
            )
            byte_planes = slot_sequence.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
            stream.write(
                pa.record_batch(
                    [
                        doc_ids,
                        *(
                            to_binary_array(p, offsets[fragment_offsets])
                            for p in byte_planes
                        ),
                    ],
                    _LAYOUT_SCHEMA,
                )
            )
    return words.take(order), layout.getvalue()


def _list_words(
    batches: Iterator[pa.RecordBatch], folder: str, pattern: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Write each block's layout and yield its words by slot. A trailing empty word ensures every block has a row."""
    pretokenize = regex.compile(pattern).findall
    use_fragments = is_split_invariant(pretokenize)
    for block in _iter_blocks(batches, size):
        words, layout = _dictionary_encode_block(block, pretokenize, use_fragments)
        words = pa.concat_arrays([words, pa.array([""])])
        block_id = xxh64_intdigest(layout)
        block_id = (
            xxh64_intdigest(
                flatten_binary(words)[0],
                xxh64_intdigest(flatten_binary(words)[1], block_id),
            )
            >> 1
        )
        write_atomic(folder, str(block_id), layout)
        yield pa.record_batch(
            {
                "word": words,
                "block": np.full(len(words), block_id),
                "slot": np.arange(len(words)),
            }
        )
        pa.default_memory_pool().release_unused()


def _encode_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each row's word and group the token ids by block. Input must be sorted by word."""
    # A word's rows can span a batch boundary, so cache the last encoded word.
    encode = lru_cache(1)(ranks.value.merger.encode_ordinary)
    id_dtype = ranks.value.narrow_type
    for batch in batches:
        word_indices, unique_words = factorize(batch["word"])
        encoded = pa.array(
            list(map(encode, unique_words.to_numpy(zero_copy_only=False))),
            pa.list_(pa.uint32()),
        )
        order = np.argsort(batch["block"].to_numpy())
        block_ids, row_counts = np.unique(batch["block"].to_numpy(), return_counts=True)
        token_ids = encoded.take(word_indices[order])
        block_offsets = sizes_to_offsets(row_counts)
        columns = {
            "slots": to_binary_array(
                batch["slot"].to_numpy()[order].astype(ID_TYPE), block_offsets
            ),
            "lengths": to_binary_array(
                np.diff(token_ids.offsets).astype(ID_TYPE), block_offsets
            ),
            "ids": to_binary_array(
                token_ids.values.to_numpy().astype(id_dtype),
                token_ids.offsets.to_numpy()[block_offsets],
            ),
        }
        yield pa.record_batch({"block": block_ids, **columns})


def _reassemble(
    encoded_words: pa.Table, folder: str, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Reassemble one block's documents. Identical blocks share an id and are emitted once per occurrence."""
    slots, lengths = (
        flatten_binary(encoded_words[name].combine_chunks(), ID_TYPE)[0]
        for name in ("slots", "lengths")
    )
    _, first_indices = np.unique(slots, return_index=True)
    ids_by_slot = to_binary_array(
        flatten_binary(encoded_words["ids"].combine_chunks(), id_dtype)[0],
        sizes_to_offsets(lengths),
    ).take(first_indices)
    for batch in pa.ipc.open_stream(read_part(folder, str(encoded_words["block"][0]))):
        doc_ids, *byte_planes = batch.columns
        slot_sequence = (
            np.column_stack([flatten_binary(plane)[0] for plane in byte_planes])
            .ravel()
            .view(ID_TYPE)
        )
        ids, offsets = flatten_binary(ids_by_slot.take(slot_sequence), id_dtype)
        doc_offsets = offsets[flatten_binary(byte_planes[0])[1]]
        columns = {
            "doc_id": doc_ids,
            "n_tokens": np.diff(doc_offsets),
            "ids": to_binary_array(ids.astype(ID_TYPE), doc_offsets),
        }
        yield from [pa.record_batch(columns)] * (len(slots) // len(first_indices))


def encode_documents(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``ids`` (binary, little-endian 32-bit), without special tokens.

    Null or empty text produces no ids, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark = documents.sparkSession
    id_dtype = ranks.narrow_type
    layout_path = new_work_folder(spark, "layouts")
    num_partitions = get_shuffle_partitions(spark)
    (layout_path / "_STARTED").write_text("")
    layout_path.discard_on_exit()
    folder = layout_path.absolute()

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reassemble(pa.Table.from_batches(batches), folder, id_dtype)

    list_words = partial(_list_words, folder=folder, pattern=pattern, size=block_bytes)
    words = ensure_deterministic(select_text_columns(documents)).mapInArrow(
        list_words, "word string, block long, slot long"
    )
    encoded_words = (
        words.repartition(num_partitions, "word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_encode_words, ranks=share(spark, ranks)),
            "block long, slots binary, lengths binary, ids binary",
        )
    )
    blocks = encoded_words.repartition(num_partitions, "block").groupBy("block")
    return blocks.applyInArrow(reassemble, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokens: DataFrame) -> DataFrame:
    """Decode the binary ``ids`` column into ``decoded`` using ``tokens``, a lookup table of ``id`` and ``bytes``.

    The vocabulary is small, so it is broadcast to avoid shuffling the ids. Null ``ids`` decode to null, and an id
    missing from the vocabulary fails the job. Any existing ``decoded`` column is replaced.
    """
    vocab = (
        tokens.select(col("id").cast("bigint"), "bytes")
        .limit(MAX_TOKENS + 1)
        .toArrow()
        .combine_chunks()
    )
    if vocab.num_rows > MAX_TOKENS:
        raise ValueError(f"A vocabulary may have {MAX_TOKENS} tokens at most.")
    broadcast_vocab = share(
        encoded.sparkSession,
        (vocab["id"].cast(pa.uint32()), vocab["bytes"].combine_chunks()),
    )

    def decode(rows: pa.Array) -> pa.Array:
        (vocab_ids, vocab_bytes), chunks = broadcast_vocab.value, []
        for row_slice in runs(get_byte_lengths(rows), CHUNK_BYTES):
            ids, offsets = flatten_binary(rows[row_slice], ID_TYPE)
            vocab_indices = pc.index_in(ids, vocab_ids)
            if vocab_indices.null_count:
                raise ValueError(
                    f"Id {pc.filter(ids, vocab_indices.is_null())[0]} is not in the vocabulary."
                )
            data, token_offsets = flatten_binary(vocab_bytes.take(vocab_indices))
            chunks.append(to_binary_array(data, token_offsets[offsets]))
        return pa.concat_arrays(chunks)

    decoded = arrow_udf(decode, "binary")(coalesce("ids", lit(b"")))
    return encoded.withColumn("decoded", when(col("ids").isNotNull(), decoded))
