"""Read and write token files, which store a corpus as one stream of range-coded token ids in ascending ``doc_id`` order.

Documents never span files. Each file is little-endian and contains:

- a header: the magic bytes, followed by the size and CRC-32 of the index (32 bits each);
- a zlib-compressed index: the lengths of its five arrays (64 bits each), followed by the arrays. These hold the
  document ids, null flags and token counts; each block's token count, alphabet size, CRC-32 and lane count; and the
  word count of each lane;
- the encoded blocks, as 32-bit words.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from touchline.llm.buffers import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    split_batches,
    runs,
)
from touchline.llm.files import (
    CorruptDataError,
    prepare_output_folder,
    read_manifest,
    read_part,
    write_manifest,
    write_part,
)
from touchline.llm.frames import share, get_shuffle_partitions, select_text_columns
from touchline.llm.range_coder import (
    BLOCK_TOKENS,
    EncodedBlock,
    decode_block,
    encode_block,
)
from touchline.llm.tokenizer import load_tokenizer
from touchline.runtime import materialize

TOKENS_PER_FILE = 7_500_000

_MAGIC = b"TOKENS01"
_HEADER = "<8sII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_INDEX_TYPES = ("<i8", "?", "<i8", "<u4", "<u4")


def serialize_token_file(
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
    block_tokens: int = BLOCK_TOKENS,
) -> bytes:
    """Serialize the documents' concatenated ``token_ids`` in evenly sized blocks of at most ``block_tokens``."""
    blocks = list(
        map(encode_block, np.array_split(token_ids, -(-len(token_ids) // block_tokens)))
    )
    block_headers = [
        value for block in blocks for value in (*block[:3], len(block.lane_words))
    ]
    index_fields = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        lengths,
        block_headers,
        np.concatenate([b.lane_words for b in blocks]),
    )
    arrays = [
        np.asarray(values, dtype) for values, dtype in zip(index_fields, _INDEX_TYPES)
    ]
    index = zlib.compress(b"".join([np.array(list(map(len, arrays)), "<i8"), *arrays]))
    return b"".join(
        [
            struct.pack(_HEADER, _MAGIC, len(index), zlib.crc32(index)),
            index,
            *(b.words for b in blocks),
        ]
    )


def parse_token_file(content: bytes) -> tuple[pa.Array, np.ndarray, list[EncodedBlock]]:
    """Parse a token file into document ids, per-document token counts and encoded blocks."""
    magic, index_size, checksum = struct.unpack(
        _HEADER, content[:_HEADER_BYTES].ljust(_HEADER_BYTES)
    )
    compressed_index = content[_HEADER_BYTES : _HEADER_BYTES + index_size]
    payload = content[_HEADER_BYTES + index_size :]
    if magic != _MAGIC or zlib.crc32(compressed_index) != checksum:
        raise CorruptDataError("This is not a token file, or its index is damaged.")
    index = zlib.decompress(compressed_index)
    arrays = []
    offset = 8 * len(_INDEX_TYPES)
    for dtype, count in zip(
        _INDEX_TYPES, np.frombuffer(index, "<i8", len(_INDEX_TYPES))
    ):
        arrays.append(np.frombuffer(index, dtype, count, offset))
        offset += arrays[-1].nbytes
    doc_ids, is_null, lengths, block_headers, lane_words = arrays
    if len(payload) != 4 * lane_words.sum():
        raise CorruptDataError("The token file is cut short.")
    blocks, offset = [], 0
    for *header, n_lanes in block_headers.reshape(-1, 4).tolist():
        block_lane_words, lane_words = np.split(lane_words, [n_lanes])
        blocks.append(
            EncodedBlock(
                *header,
                block_lane_words,
                np.frombuffer(payload, "<u4", block_lane_words.sum(), offset),
            )
        )
        offset += blocks[-1].words.nbytes
    return pa.array(doc_ids.copy(), mask=is_null), lengths, blocks


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    folder: str | None = None,
    file_tokens: int = TOKENS_PER_FILE,
    block_tokens: int = BLOCK_TOKENS,
) -> str:
    """Tokenize each text, append ``end_id``, write files of about ``file_tokens`` tokens and return the output folder.

    Null document ids sort first, and ties are broken by the text's hash. Null or empty text is stored as just
    ``end_id``. ``folder`` must be empty and defaults to a new directory under the shared folder.
    """
    spark = documents.sparkSession
    root = prepare_output_folder(spark, folder, "tokens")
    tokenizer = share(spark, load_tokenizer(tokenizer_path))

    def tokenize_and_buffer(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        buffer, n_tokens = [], 0
        for batch in split_batches(batches, "text", min(CHUNK_BYTES, file_tokens)):
            token_ids, offsets = tokenizer.value.encode(batch["text"], end_id)
            buffer.append((batch["doc_id"].to_pylist(), np.diff(offsets), token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                yield buffer
                buffer, n_tokens = [], 0
        if buffer:
            yield buffer

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_index, buffer in enumerate(tokenize_and_buffer(batches)):
            doc_ids = pa.array(
                [doc_id for chunk in buffer for doc_id in chunk[0]], pa.int64()
            )
            lengths, token_ids = (
                np.concatenate([chunk[field] for chunk in buffer]) for field in (1, 2)
            )
            buffer.clear()
            content = serialize_token_file(doc_ids, lengths, token_ids, block_tokens)
            file_name = write_part(root, file_index, ".tokens", content)
            stats = {
                "documents": len(lengths),
                "tokens": len(token_ids),
                "bytes": len(content),
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "task": partition_id, "start": start, **stats}]
            )
            start += len(token_ids)

    sort_keys = ("doc_id", xxhash64("text"))
    sorted_documents = (
        select_text_columns(documents)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    schema = "file string, task bigint, start bigint, documents bigint, tokens bigint, bytes bigint"
    files = materialize(sorted_documents.mapInArrow(write_partition, schema))

    # The unpartitioned window is cheap because it only sorts one row per task.
    task_totals = files.groupBy("task").agg(F.sum("tokens").alias("total"))
    task_offsets = task_totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("earlier"),
    )
    manifest = files.join(task_offsets, "task").withColumn(
        "start", col("start") + col("earlier")
    )
    write_manifest(manifest.drop("task", "earlier"), root)
    return root


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (binary).

    Every block is validated against its checksum. A corrupt file fails the job with an error that names the file.
    """
    manifest, root = read_manifest(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            try:
                doc_ids, lengths, blocks = parse_token_file(
                    read_part(root, entry["file"])
                )
                token_ids, offsets = np.concatenate(
                    list(map(decode_block, blocks))
                ), sizes_to_offsets(lengths)
            except CorruptDataError as error:
                raise CorruptDataError(f"{entry['file']}: {error}") from None
            columns = {
                "start": offsets[:-1] + entry["start"],
                "n_tokens": np.diff(offsets),
            }
            documents = pa.record_batch(
                {
                    "doc_id": doc_ids,
                    **columns,
                    "ids": to_binary_array(token_ids, offsets),
                }
            )
            yield from (
                documents[row_slice] for row_slice in runs(lengths, CHUNK_BYTES)
            )

    return manifest.select("file", "start").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
