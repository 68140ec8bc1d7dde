"""Test distributed listing and reading of directory trees of small files. File contents are synthetic."""

import pytest

from tests.support.compare import collect_sorted_rows
from touchline.sources import tree
from touchline.sources.filesystem import StoragePath
from touchline.sources.landing import scan_tree

VISIBLE_FILES = {
    "a.json": b"{}",
    "league_id=1/x y/100%.json": b"\xff\x00",
    "_k=v/b.json": b"1",
    "d.json/e/f/g.json": b"[]",
}
SKIPPED_FILES = {
    "empty.json": b"",
    ".a.json": b"1",
    "_a.json": b"1",
    "_tmp/a.json": b"1",
    "a.txt": b"1",
    "A.JSON": b"1",
}


@pytest.fixture
def folder(tmp_path) -> str:
    for relative_path, content in (VISIBLE_FILES | SKIPPED_FILES).items():
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).write_bytes(content)
    return str(tmp_path)


def test_scan_plan_does_not_list_document_files(spark, folder):
    files_df = scan_tree(spark, folder)
    assert not [name for name in files_df.inputFiles() if name.endswith(".json")]
    assert files_df.count() == len(VISIBLE_FILES)


def test_read_tree_matches_binary_file_source(spark, folder, monkeypatch):
    monkeypatch.setattr(tree, "BATCH_BYTES", 3)
    monkeypatch.setattr(tree, "BATCH_PATHS", 2)
    monkeypatch.setattr(tree, "_tasks", lambda root, paths: 1)
    expected_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    assert collect_sorted_rows(
        tree.read_tree(StoragePath(spark, folder), "*.json")
    ) == collect_sorted_rows(expected_df)


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert scan_tree(spark, str(tmp_path)).count() == 0
