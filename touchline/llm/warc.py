"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

A ``.warc.zst`` file starts with a skippable frame containing the dictionary. Each record is compressed in its own
frame, which allows random access by offset, while the dictionary captures the markup common to all pages.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, pmod, sha2, unhex, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.buffers import split_batches
from touchline.llm.files import (
    CorruptDataError,
    prepare_output_folder,
    read_manifest,
    read_part,
    write_manifest,
    write_part,
)
from touchline.llm.frames import join_salted, utf8
from touchline.runtime import materialize

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1000
TARGET_FILE_BYTES = 64 * 2**20

_MAX_SAMPLED_BYTES = 64 * 2**10
_FRAME_HEADER = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER)
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_READ_CHUNK_BYTES = 8192
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _build_target_uri(page_id: int | None, url: bytes) -> str:
    return quote(url, _URI_PUNCTUATION) or f"urn:page:{page_id}"


def _build_record_id(page_id: int | None, target_uri: str, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target_uri} {digest}')}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record with no payload if it has an ``original``."""
    payload = page["payload"]
    original = page.get("original")
    digest = hashlib.sha1(payload).hexdigest()
    target_uri = _build_target_uri(page["page_id"], page["url"])
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page["page_id"], target_uri, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        original_uri = _build_target_uri(original["page_id"], original["url"])
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(
                original["page_id"], original_uri, digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"".join([_format_headers("WARC/1.1", fields), block, b"\r\n\r\n"])


def parse_record(record: bytes) -> dict:
    """Parse a record written by ``format_record``. For responses, compute the payload size and verify the digest."""
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["content-length"])])
    is_response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise CorruptDataError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    page_id, refers_to = (
        fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
    }


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Train a Zstandard dictionary. Small inputs are repeated because the trainer needs a few dozen samples."""
    samples = records * -(-64 // len(records))
    return zstandard.train_dictionary(
        size, samples, k=512, d=8, split_point=1.0
    ).as_bytes()


def compress_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, file_bytes: int
) -> Iterator[list]:
    """Compress records and yield one list of frames per output file of roughly ``file_bytes``."""
    compressed_dictionary = zstandard.compress(dictionary)
    dictionary_frame = (
        struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames, size = [dictionary_frame], 0
    for record in records:
        frames.append(compressor.compress(record))
        size += len(frames[-1])
        if size >= file_bytes:
            yield frames
            frames, size = [dictionary_frame], 0
    if size:
        yield frames


def decompress_archive(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Decompress an archive with its embedded dictionary and yield ``(offset, record)`` pairs."""
    magic, size = struct.unpack(
        _FRAME_HEADER, content[:_FRAME_HEADER_BYTES].ljust(_FRAME_HEADER_BYTES)
    )
    if magic != _DICTIONARY_MAGIC:
        raise CorruptDataError("The archive does not begin with a dictionary frame.")
    position = _FRAME_HEADER_BYTES + size
    dictionary = zstandard.decompress(content[_FRAME_HEADER_BYTES:position])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while position < len(content):
        offset = position
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = content[position : position + _READ_CHUNK_BYTES]
            if not chunk:
                raise CorruptDataError("The archive is cut short.")
            parts.append(frame_decoder.decompress(chunk))
            position += len(chunk) - len(frame_decoder.unused_data)
        yield offset, b"".join(parts)


def _find_revisits(digests: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the join key (``identity``) of each page with a duplicate payload and the ``original`` it refers to."""
    eligible = digests.where(col("size") >= min_revisit_bytes)
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(original, count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    duplicate_pages = join_salted(
        eligible.select("page_id", "digest"),
        duplicate_digests,
        "digest",
        "page_id",
        "inner",
    )
    revisits = duplicate_pages.where(
        ~col("page_id").eqNullSafe(col("original.page_id"))
    )
    return revisits.select(
        F.struct("page_id", "digest").alias("identity"), "original"
    ).distinct()


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    sample_records: int = SAMPLE_RECORDS,
    level: int = 3,
    file_bytes: int = TARGET_FILE_BYTES,
    captured_at: datetime | None = None,
) -> str:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the output folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the rows with the largest id become
    responses and the rest become revisits. A null id sorts lowest. A null ``html`` is written as an empty payload,
    and a null or empty ``url`` becomes ``urn:page:<id>``. Other columns are ignored. The dictionary is trained on at
    most ``sample_records`` records of up to 64 KiB. ``folder`` must be empty and defaults to a new folder under the
    shared folder.
    """
    root = prepare_output_folder(pages.sparkSession, folder, "warc")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.select(
        col("page_id").cast("bigint"),
        utf8("url").alias("url"),
        utf8("html").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = materialize(
        rows.select("page_id", "url", digest, length("payload").alias("size"))
    )

    is_sampled = (
        pmod(xxhash64("page_id", "url"), lit(digests.count() // sample_records + 1))
        == 0
    )
    sample = rows.where(
        is_sampled & (length("payload") + length("url") <= _MAX_SAMPLED_BYTES)
    ).limit(sample_records)
    empty_page = {"page_id": 0, "url": b"", "payload": b""}
    dictionary = build_dictionary(
        [
            format_record(page, date)
            for page in sample.toArrow().to_pylist() or [empty_page]
        ]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        records = (format_record(page, date) for page in partition_pages)
        for part_number, frames in enumerate(
            compress_archives(records, dictionary, level, file_bytes)
        ):
            name = write_part(root, part_number, ".warc.zst", b"".join(frames))
            yield pa.record_batch(
                {
                    "file": [name],
                    "records": [len(frames) - 1],
                    "bytes": [sum(map(len, frames))],
                }
            )

    keyed = rows.withColumn("identity", F.struct("page_id", digest))
    with_originals = keyed.join(
        materialize(_find_revisits(digests, min_revisit_bytes)), "identity", "left"
    ).drop("identity")
    write_manifest(
        with_originals.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        ),
        root,
    )
    return root


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives into one row per record, including the ``file`` and ``offset`` of its frame.

    Revisit records have a null ``payload``, the size and SHA-1 of the original payload, and the original response's
    ``page_id`` in ``refers_to``. A corrupt file fails the job with an error that names the file.
    """
    files, root = read_manifest(spark, folder)

    def read_records(name: str) -> Iterator[dict]:
        try:
            for offset, record in decompress_archive(read_part(root, name)):
                yield parse_record(record) | {"file": name, "offset": offset}
        except (CorruptDataError, zstandard.ZstdError) as error:
            raise CorruptDataError(f"{name}: {error}") from None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for name in batch["file"].to_pylist()
            for record in read_records(name)
        )
        while chunk := list(islice(records, 256)):
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)

    return files.select("file").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
