"""Round-trip tests for WARC archives. The pages and file corruption are synthetic."""

import struct
from hashlib import sha1

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpus import sort_rows, prose, with_conflicting_columns
from tests.support.compare import collect_sorted_rows
from touchline.llm.warc import (
    build_dictionary,
    compress_archives,
    format_record,
    read_archives,
    write_archives,
)

LARGE, ALMOST = "é" * 500, "x" * 999
# Page ID, URL, HTML and, for expected revisit records, the original page's ID.
PAGES = [
    (1, "http://a.example/1", LARGE, 9),
    (9, "http://a.example/9", LARGE, None),
    (9, "http://a.example/9", LARGE, None),
    (None, None, LARGE, 9),
    (4, "", LARGE, 9),
    (4, "http://a.example/again", "<p>the same id with another page</p>", None),
    (2, "http://a.example/2", ALMOST, None),
    (3, "http://a.example/3", ALMOST, None),
    (5, "http://a.example/é x\r\nWARC-Type: revisit", None, None),
    (6, "http://a.example/6", "", None),
    (
        0,
        "http://a.example/0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 40,
        None,
    ),
    (
        -1,
        "http://a.example/-1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 40,
        0,
    ),
    (2**62, "http://a.example/long", prose(3, 100_000), None),
]


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    write_archives(pages(spark, PAGES), folder, file_bytes=300)
    return folder


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    expected = []
    for page_id, _, html, original_id in PAGES:
        payload = (html or "").encode()
        is_response = original_id is None
        stored_fields = ("response", payload) if is_response else ("revisit", None)
        expected.append(
            (
                page_id,
                *stored_fields,
                len(payload),
                sha1(payload).hexdigest(),
                original_id,
            )
        )
    records_df = read_archives(spark, archive)
    assert collect_sorted_rows(records_df.drop("url", "file", "offset")) == sort_rows(
        expected
    )
    assert {"urn:page:4", "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"} < {
        r.url for r in records_df.collect()
    }


def test_random_access_needs_only_offset_and_dictionary_frame(spark, archive):
    record_ids, referenced_ids = set(), set()
    for record in read_archives(spark, archive).collect():
        content = (archive / record.file).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = zstandard.get_frame_parameters(content[record.offset :])
        assert (
            magic == 0x184D2A5D
            and frame.has_checksum
            and frame.dict_id == dictionary.dict_id() != 0
        )
        record_bytes = zstandard.ZstdDecompressor(dictionary).decompress(
            content[record.offset :]
        )
        header, block = record_bytes.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Type"] == record.record_type
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        (referenced_ids if "WARC-Refers-To" in fields else record_ids).add(
            fields.get("WARC-Refers-To", fields["WARC-Record-ID"])
        )
    assert len(referenced_ids) == 2 and referenced_ids < record_ids


def test_dictionary_improves_compression_of_held_out_records():
    template = "<html><head><title>{}</title><link rel=stylesheet href=/site.css></head><body><p>{}</p></body></html>"
    payloads = [
        template.format(index, prose(index, 40)).encode() for index in range(600)
    ]
    records = [
        format_record(
            {"page_id": 1, "url": b"http://a.example", "payload": payload}, ""
        )
        for payload in payloads
    ]
    (frames,) = compress_archives(
        records[300:], build_dictionary(records[:300]), 3, 2**30
    )
    assert sum(map(len, frames[1:])) < 0.6 * sum(
        len(zstandard.compress(record)) for record in records[300:]
    )


@pytest.mark.parametrize(
    "damage", [lambda content: content[:-3], lambda content: content[:-9] + bytes(9)]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    write_archives(pages(spark, PAGES[:1]), tmp_path)
    (path,) = tmp_path.glob("*.warc.zst")
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match=path.name):
        read_archives(spark, tmp_path).collect()


def test_empty_input_produces_no_records(spark):
    assert read_archives(spark, write_archives(pages(spark, []))).isEmpty()
