"""Tests for JSON validation, scanning, archiving and unpacking. The corrupt payloads are synthetic."""

import json
from hashlib import md5

import pytest
from pyspark.sql.functions import left, lit, to_json

from tests.support.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.tables import make_file_rows, read_table, write_tables
from touchline.ingest import extracts, unpack
from touchline.operators.reshape import union_by_name
from touchline.plans import extract, files, views
from touchline.plans.common_sql import latest_valid_files
from touchline.runtime import materialize
from touchline.sources import documents
from touchline.sources.filesystem import StoragePath
from touchline.sources.landing import read_landed_files, export_file_tree

PICKS_PATH = "manager/manager_5_2.json"
VALIDATION_CASES = {
    '{"picks": []}': "valid",
    '\r\n {"picks": null}\t': "valid",
    '{"pi\\u0063ks": 1, "end_of_text": 2}': "valid",
    '{"picks": 1, "picks": 2}': "valid",
    None: "empty",
    " \n": "empty",
    '{"picks":': "malformed",
    '{"picks": []} x': "malformed",
    '{"picks": []}]': "malformed",
    '{"picks": []},{"picks": []}': "malformed",
    '{"picks": []},{"end_of_text":true}]': "malformed",
    '{"picks": [1,]}': "malformed",
    '{"picks": NaN}': "malformed",
    '{"picks": 01}': "malformed",
    '{"picks": "a\nb"}': "malformed",
    '{"picks": "\\x"}': "malformed",
    "{'picks': []}": "malformed",
    "1 2": "malformed",
    "null": "not_object",
    '"{}"': "not_object",
    '[{"picks": []}]': "not_object",
    "{}": "missing_key",
    '{"Picks": []}': "missing_key",
    '{"cached": {"picks": []}}': "missing_key",
}


def test_validation_classifies_each_error_type(spark, tmp_path):
    file_rows = make_file_rows(
        *[(PICKS_PATH, body) for body in VALIDATION_CASES],
        ("manager_5_2_1.json", "{}"),
        ("manager_.json", None),
    )
    source = write_tables(tmp_path / "in", league_files=file_rows)
    verdicts = collect_sorted_rows(
        files.json_shape_check(spark, source, tmp_path / "out"), "file_id", "verdict"
    )
    assert (
        dict(zip(VALIDATION_CASES, [verdict for _, verdict in verdicts]))
        == VALIDATION_CASES
    )
    assert [verdict for _, verdict in verdicts[-2:]] == ["unknown_file"] * 2
    rejected_df = spark.read.parquet(
        str(tmp_path / "out/checked_documents/outcome=rejected")
    )
    verdict_by_body = {
        row.body: row.verdict
        for row in rejected_df.where(rejected_df.path == PICKS_PATH).collect()
    }
    assert verdict_by_body == {
        body: verdict
        for body, verdict in VALIDATION_CASES.items()
        if verdict != "valid"
    }


def test_failed_fetch_is_quarantined_and_latest_valid_version_is_used(spark, tmp_path):
    squads = [
        {"picks": [{"element": element, "position": 12}, {"element": 9}]}
        for element in (1, 2)
    ]
    source = write_tables(
        tmp_path / "in",
        league_files=make_file_rows(
            *[(PICKS_PATH, body) for body in (*squads, "<html>")]
        ),
    )
    picks_df = extract.ingest_picks(spark, source, tmp_path / "out")
    actual = collect_sorted_rows(
        picks_df, "entry", "event", "slot", "element", "played"
    )
    assert actual == [(5, 2, None, 9, False), (5, 2, 12, 2, False)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine/picks"))
    assert collect_sorted_rows(quarantine_df, "path", "body", "verdict") == [
        (PICKS_PATH, "<html>", "malformed")
    ]
    assert (
        "played"
        not in spark.read.parquet(
            str(tmp_path / "out/manager_picks_as_sent.parquet")
        ).columns
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    picks = [
        {"element": {"id": [1]}, "position": 1},
        {"element": 2, "position": "first"},
        3,
        {"element": 4},
    ]
    file_rows = make_file_rows(
        (PICKS_PATH, {"picks": picks}), ("manager_6_2.json", {"picks": picks[:2]})
    )
    source = write_tables(tmp_path, league_files=file_rows)
    assert collect_sorted_rows(
        extract.ingest_picks(spark, source), "entry", "slot", "element"
    ) == [
        (5, None, None),
        (5, None, 2),
        (5, None, 4),
        (5, 1, None),
        (6, None, 2),
        (6, 1, None),
    ]


def test_empty_substitutions_table_is_written_with_schema(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", league_files=make_file_rows((PICKS_PATH, {"picks": []}))
    )
    assert extract.ingest_auto_subs(spark, source, tmp_path / "out").isEmpty()
    assert (
        "seq_per_wk_per_manager"
        in spark.read.parquet(str(tmp_path / "out/auto_subs.parquet")).columns
    )


def test_each_bootstrap_object_is_written_as_one_nested_row(
    spark, small_season, tmp_path
):
    extract.ingest_bootstrap(spark, small_season, tmp_path)
    for key in extract.NESTED_BOOTSTRAP_KEYS:
        nested_df = spark.read.parquet(str(tmp_path / f"bootstrap_{key}.parquet"))
        assert nested_df.count() == 1 and any(
            "struct<" in dtype for _, dtype in nested_df.dtypes
        )


def test_file_tree_export_writes_latest_versions_byte_for_byte(spark, tmp_path):
    bodies = {
        "division_9/manager_5_2.json": "\N{BYTE ORDER MARK}é😀\r\n\n",
        "manager_5.json": "{",
        "a/gw_3.json": " ",
    }
    unsafe_files = [
        ("../escape.json", "{}"),
        ("/root.json", "{}"),
        ("_hidden/a.json", "{}"),
        ("manager_5.json", ""),
    ]
    source = write_tables(
        tmp_path / "in",
        league_files=make_file_rows(
            ("manager_5.json", "old"), *bodies.items(), *unsafe_files
        ),
    )
    export_dir = tmp_path / "a tree 100%"
    assert (
        export_file_tree(
            read_landed_files(spark, source), StoragePath(spark, str(export_dir))
        )
        == 3
    )
    ids_by_path = {
        "division_9/manager_5_2.json": (5, 2),
        "manager_5.json": (5, None),
        "a/gw_3.json": (None, None),
    }
    assert collect_sorted_rows(files.document_inventory(spark, str(export_dir))) == [
        (
            1,
            path,
            *ids_by_path[path],
            len(body.encode()),
            md5(body.encode()).hexdigest(),
        )
        for path, body in sorted(bodies.items())
    ]


def test_extraction_from_file_tree_matches_extraction_from_tables(
    spark, small_season, tmp_path
):
    current_df = documents.current_documents(
        read_landed_files(spark, small_season), documents.MANAGER_PICKS
    )
    export_file_tree(current_df, StoragePath(spark, str(tmp_path)))
    assert_same_rows(
        extract.ingest_picks(spark, str(tmp_path)),
        extract.ingest_picks(spark, small_season),
    )


def test_archive_preserves_json_values(spark, awkward, small_season, tmp_path):
    for source in (small_season, awkward):
        expected = {
            row["file_id"]: (kind.required_key, json.loads(row["body"]))
            for kind in documents.LEAGUE_KINDS
            for row in run_sql(
                source, f"FROM {latest_valid_files(kind.pattern(), kind.required_key)}"
            ).to_pylist()
        }
        archived_rows = files.json_sink(spark, source, tmp_path).collect()
        assert len(archived_rows) == len(expected)
        for row in archived_rows:
            kind, document = expected[row.file_id]
            assert (row.kind, json.loads(row.body)) == (kind, document)
            assert row.item_count == (
                len(document[kind]) if isinstance(document[kind], list) else None
            )
            assert "\\u" not in row.body
    archive_text = "".join(
        path.read_text("utf-8") for path in tmp_path.glob("archive/kind=*/*.json")
    )
    assert "Åö😀" in archive_text and "\\u" not in archive_text


def test_profiles_keep_all_fields_except_league_set(spark, tmp_path):
    document = {
        "history": [],
        "entry": {"id": 5, "league_set": [1], "motto": {"é": None}},
    }
    file_rows = make_file_rows(
        ("manager_5.json", document), ("manager_6.json", {"history": 1})
    )
    source = write_tables(tmp_path, league_files=file_rows)
    (_, profile), row_without_profile = collect_sorted_rows(
        views.manager_profiles(spark, source), "entry", "profile"
    )
    assert (json.loads(profile), row_without_profile) == (
        {"id": 5, "motto": {"é": None}},
        (6, None),
    )


@pytest.fixture
def irregular(tmp_path):
    records = [{"x": 1, "VOID": None}, {"x": 2.5, "a.b": {}, "OBJECT<": [None], "X": 0}]
    document = {
        "transactions": records,
        "b": {"y": 3},
        "c": 4,
        "d": [],
        "e": ["text"],
        "../f": {},
    }
    return write_tables(
        tmp_path / "in", league_files=make_file_rows(("transactions.json", document))
    )


def test_unpack_writes_one_table_per_key_with_records(spark, irregular, tmp_path):
    assert collect_sorted_rows(
        files.json_unpack_tables(spark, irregular, tmp_path / "out", prefix=False)
    ) == [
        ("../f", 1, ""),
        ("b", 1, "y"),
        ("e", 1, ""),
        ("transactions", 2, "OBJECT<,VOID,X,a.b,x"),
    ]
    assert len(list((tmp_path / "out").iterdir())) == 4
    assert [row["_value"] for row in read_table(tmp_path / "out", "e")] == ["text"]
    assert read_table(tmp_path / "out", "b") == [
        {"_league_id": 1, "_path": "transactions.json", "y": 3}
    ]


def test_unpack_keys_and_table_names_are_configurable(spark, irregular, tmp_path):
    options = {"keys": ["b", "transactions"], "names": ["mine", "odd"]}
    report_df = files.json_unpack_tables(
        spark, irregular, tmp_path / "out", export_csv=True, **options
    )
    assert collect_sorted_rows(report_df) == [
        ("mine", 1, "y"),
        ("odd", 2, "OBJECT<,VOID,X,a.b,x"),
    ]
    assert spark.read.csv(str(tmp_path / "out/csv/mine"), header=True).first().y == "3"
    with pytest.raises(ValueError, match="one output name for each key"):
        files.json_unpack_tables(spark, irregular, keys=["b", "c"], names=["mine"])


def test_unpack_keeps_all_fields_of_selected_document_kind(spark, tmp_path):
    file_rows = make_file_rows(
        (PICKS_PATH, {"picks": [{"element": 1}]}),
        ("manager_6_3.json", {"picks": [{"locked": True}]}),
    )
    report_df = files.json_unpack_tables(
        spark, write_tables(tmp_path, league_files=file_rows), kinds=["picks"]
    )
    assert collect_sorted_rows(report_df) == [("manager_picks", 2, "element,locked")]


def test_league_id_is_derived_from_partition_directory_and_document_kind(
    spark, tmp_path
):
    for relative_path in (
        "manager_1.json",
        "league_id=7/manager_2.json",
        "league_id=7/bootstrap.json",
    ):
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text("{}")
    actual = collect_sorted_rows(
        read_landed_files(spark, tmp_path), "league_id", "path"
    )
    assert actual == [
        (None, "bootstrap.json"),
        (0, "manager_1.json"),
        (7, "manager_2.json"),
    ]


def test_extracts_rows_only_when_value_matches_declared_json_type(spark, tmp_path):
    values = [{}, {"id": 1}, [{"id": 1}, {"id": 2}], 7]
    specs = (*extracts.ALL_EXTRACTS, extracts.TRADES)
    file_names = {spec.kind.pattern("1") for spec in specs}
    bodies = [dict.fromkeys((spec.key for spec in specs), value) for value in values]
    file_rows = make_file_rows(
        *[
            (f"{case}/{name}", body)
            for case, body in enumerate(bodies)
            for name in file_names
        ]
    )
    source = write_tables(tmp_path, league_files=file_rows)
    validated_df = materialize(
        documents.validate_files(read_landed_files(spark, source))
    )
    extracted_df = union_by_name(
        spec.rows(validated_df).select(lit(spec.name).alias("table"), "file_id")
        for spec in specs
    )
    counts_df = (
        extracted_df.join(validated_df, "file_id")
        .groupBy("table", left("path", lit(1)))
        .count()
    )
    object_tables = ("leagues", "manager_entries")
    array_counts = [
        (spec.name, "2", 2) for spec in specs if spec.name not in object_tables
    ]
    assert collect_sorted_rows(counts_df) == sorted(
        [*array_counts, *((name, case, 1) for name in object_tables for case in "01")]
    )
    assert (
        collect_sorted_rows(
            extract.extract_run(spark, source, export_csv=False),
            "row_count",
            "file_count",
        )
        == [(4, 3)] * 15
    )


def test_archive_only_unescapes_non_ascii_characters(spark, tmp_path):
    unchanged_fields = r'"big": [123456789012345678901234567890123456789012, 1e400], "other": "\\u00e9 \u0022 \ud83d \n"'
    body = r'{"picks": "\u00C5\ud83d\ude00\\\u00e9", ' + unchanged_fields + "}"
    archived_df = files.json_sink(
        spark, write_tables(tmp_path, league_files=make_file_rows((PICKS_PATH, body)))
    )
    assert archived_df.first().body == r'{"picks": "Å😀\\é", ' + unchanged_fields + "}"


def test_unpack_handles_nested_field_case_collisions_across_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(unpack, "TABLES_AT_ONCE", 2)
    colliding_fields = {"id": 1, "ID": 2}
    document = {
        "transactions": [{"id": 1, "meta": {"deep": [colliding_fields]}}],
        "b": [[colliding_fields]],
        "c": {},
    }
    source = write_tables(
        tmp_path / "in", league_files=make_file_rows(("transactions.json", document))
    )
    report_df = files.json_unpack_tables(spark, source, tmp_path / "out", prefix=False)
    assert collect_sorted_rows(report_df) == [
        ("b", 1, ""),
        ("c", 1, ""),
        ("transactions", 1, "id,meta"),
    ]
    meta = (
        spark.read.parquet(str(tmp_path / "out/transactions.parquet"))
        .select(to_json("meta"))
        .first()[0]
    )
    assert (
        json.loads(meta) == {"deep": [colliding_fields]}
        and len(list((tmp_path / "out").iterdir())) == 3
    )


def test_undeclared_fields_become_columns_with_inferred_types(spark, tmp_path):
    picks = [
        {
            "element": 1,
            "position": 2,
            "locked": True,
            "cost": 4,
            "odd": 1.5,
            "Element": "x",
            "event": 9,
        },
        {
            "element": 3,
            "locked": False,
            "cost": 0.5,
            "odd": True,
            "slot": {},
            "never": None,
        },
        {"odd": "7", "slot": {"a": [1]}},
    ]
    source = write_tables(
        tmp_path / "in", league_files=make_file_rows((PICKS_PATH, {"picks": picks}))
    )
    report_df = extract.extract_all_fields(spark, source, tmp_path / "out")
    assert collect_sorted_rows(
        report_df, "field", "filled", "true_count", "number_sum"
    ) == [
        ("Element", 1, 0, None),
        ("cost", 2, 0, 4.5),
        ("element", 2, 0, 4),
        ("locked", 2, 1, None),
        ("odd", 3, 1, 1.5),
        ("position", 1, 0, 2),
        ("slot", 2, 0, None),
    ]
    dtypes = dict(
        spark.read.parquet(str(tmp_path / "out/manager_picks.parquet")).dtypes
    )
    assert {
        "slot": "int",
        "locked": "boolean",
        "cost": "double",
        "slot_": "variant",
    }.items() <= dtypes.items()
