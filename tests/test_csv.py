"""Test CSV reads and writes against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random
import re
from collections import Counter

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import read_table
from touchline.plans import files
from touchline.sources.output import Output

BOM = "\N{BYTE ORDER MARK}"


def read_reference_csv(
    source: str, name: str, dtypes: list[tuple[str, str]]
) -> tuple[Counter, int]:
    """Parse the CSV exports named ``name`` and return the typed records and the rejected record count."""

    def cast_value(text: str | None, dtype: str):
        if dtype == "boolean":
            return {"True": True, "False": False}.get(text)
        if dtype != "string":
            return (
                int(text.removesuffix(".0"))
                if re.fullmatch(r"-?[0-9]+(\.0)?", text or "")
                else None
            )
        return text or None

    rows, rejected_count = Counter(), 0
    for file in read_table(source, "csv_extracts"):
        if file["body"] and file["path"].split("/")[-1] == name:
            header, *records = csv.reader(
                io.StringIO(file["body"].removeprefix(BOM), newline="")
            )
            rejected_count += sum(len(record) != len(header) for record in records)
            for record in (
                dict(zip(header, record))
                for record in records
                if len(record) == len(header)
            ):
                rows[
                    file["league_id"],
                    *[
                        cast_value(record.get(column), dtype)
                        for column, dtype in dtypes
                    ],
                ] += 1
    return rows, rejected_count


@pytest.mark.parametrize("folder", ["awkward", "medium_season"])
def test_draft_export_scan_matches_python_csv_reader(spark, request, folder, tmp_path):
    source = request.getfixturevalue(folder)
    parsed_df = files.csv_scan(spark, source, tmp_path)
    expected, rejected_count = read_reference_csv(
        source, files.DRAFT_EXPORT, parsed_df.dtypes[1:]
    )
    assert expected and Counter(collect_sorted_rows(parsed_df)) == expected
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine/initial_draft_picks_choices")
    )
    assert (
        quarantine_df.dropna(subset=["file_id", "path", "record"]).count()
        == rejected_count
    )


@pytest.mark.parametrize("folder", ["awkward", "medium_season"])
def test_unions_exported_and_stored_transactions_by_name(spark, request, folder):
    source = request.getfixturevalue(folder)
    union_df = files.all_transactions(spark, source)
    exported, _ = read_reference_csv(
        source, files.TRANSACTIONS_EXPORT, union_df.dtypes[2:]
    )
    stored = [
        ("stored", *map(row.get, union_df.columns[1:]))
        for row in read_table(source, "league_transactions")
    ]
    assert Counter(collect_sorted_rows(union_df)) == Counter(
        [*stored, *[("csv", *row) for row in exported.elements()]]
    )


def test_reads_partitioned_directory_with_inferred_schema(spark, tmp_path):
    long_text = 'a "quoted",\nline ' * 20_000
    escaped = long_text.replace('"', '""')
    bodies = {
        1: f'{BOM},n,ok,note\r\n0,12.0,True,"{escaped}"\r\n',
        2: 'note,n,share,blank\n5" nail,-3,0.5,\n\n',
    }
    for league, body in bodies.items():
        (tmp_path / f"league_id={league}").mkdir()
        (tmp_path / f"league_id={league}/any.csv").write_bytes(body.encode())
    parsed_df = files.csv_scan(spark, str(tmp_path), name="any.csv", columns=None)
    expected_types = {
        "n": "bigint",
        "ok": "boolean",
        "note": "string",
        "share": "double",
        "blank": "string",
    }
    assert dict(parsed_df.dtypes) == {"league_id": "bigint", **expected_types}
    assert collect_sorted_rows(parsed_df, *expected_types) == [
        (-3, None, '5" nail', 0.5, None),
        (12, True, long_text, None, None),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        " ",
        "#",
        "'",
        "\0",
        BOM,
        " ",
        "é😀",
        "NA",
        "null",
    ]
    texts = [
        *tokens,
        '""',
        "x" * 100_000,
        *["".join(rng.choices(tokens, k=4)) for _ in range(3000)],
    ]
    rows = [(text, 2**63 - 1 - index, text) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = spark.createDataFrame(rows, "first string, id bigint, last string")
    assert Counter(
        collect_sorted_rows(Output(spark, tmp_path).csv("texts", df))
    ) == Counter(rows)
    parsed_texts = []
    for path in (tmp_path / "texts").glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert header == [f"{BOM}first", "id", "last"]
        parsed_texts += [record[2] for record in records]
    assert Counter(parsed_texts) == Counter([*texts, ""])


def test_skip_empty_skips_new_table_but_overwrites_existing_table(spark, tmp_path):
    writer = Output(spark, tmp_path)
    writer.csv("numbers", spark.range(0), skip_empty=True)
    assert not (tmp_path / "numbers").exists()
    assert writer.csv("numbers", spark.range(9)).count() == 9
    writer.csv("numbers", spark.range(0), skip_empty=True)
    assert spark.read.csv(str(tmp_path / "numbers"), header=True).count() == 0


def test_export_writes_key_column_first_and_nested_values_as_json(
    spark, small_season, tmp_path
):
    files.export_trades(spark, small_season, tmp_path)
    path = max(
        (tmp_path / "csv/trades").glob("*.csv"), key=lambda file: file.stat().st_size
    )
    header, first_row, *_ = csv.reader(io.StringIO(path.read_text("utf-8")))
    assert header[0] == f"{BOM}offered_entry"
    assert first_row[header.index("items")].startswith('[{"element_in":')
