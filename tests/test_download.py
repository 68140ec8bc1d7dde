"""Tests for the download job against a file-based mock of the API. The responses are synthetic."""

import json
from collections import Counter
from http import client
from unittest.mock import Mock

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_file_rows, write_tables
from touchline.ingest.manifest import build_game_manifest
from touchline.plans import download, extract
from touchline.sources.landing import landing_signature
from touchline.sources.web import WebService, split_manifest

MOCK_RESPONSES = {
    "game": {"current_event": 2},
    "bootstrap-static": {"elements": [{"id": 1}, {"id": 7}]},
    "element-summary/7": {
        "fixtures": [],
        "history": [{"id": 1, "event": 1, "total_points": 4}],
    },
    f"league/{2**53 + 1}/details": {
        "league": {"name": "Å"},
        "league_entries": [{"entry_id": 5}, {}],
    },
    "entry/5/history": {"history": []},
    "entry/5/event/1": {"picks": [{"element": 7, "position": 1}]},
    "entry/5/event/2": "The game is being updated.",
}


def make_mock_service(mirror_dir, responses: dict) -> WebService:
    for endpoint, payload in responses.items():
        (mirror_dir / endpoint).parent.mkdir(parents=True, exist_ok=True)
        (mirror_dir / endpoint).write_text(
            json.dumps(payload, ensure_ascii=False), "utf-8"
        )
    return WebService(mirror_dir.as_uri(), connections=2, backoff=0)


def test_download_saves_valid_responses_and_retries_failures_on_resume(spark, tmp_path):
    league_id, target = 2**53 + 1, tmp_path / "out"
    service = make_mock_service(tmp_path / "a mirror", MOCK_RESPONSES)
    report_df = download.download_leagues(
        spark, [league_id], service, target, as_files=True
    )
    missing_count = 4 + 38 + 5 + 2 + 3 - 7
    outcomes = Counter(collect_sorted_rows(report_df, "status", "verdict"))
    assert outcomes == {
        (200, "valid"): 6,
        (200, "not_object"): 1,
        (404, "empty"): missing_count,
    }
    assert collect_sorted_rows(download.refetch_backlog(spark, target)) == [
        (league_id, 5, 2, 1, "invalid")
    ]
    signature = landing_signature(spark, target)

    fixed_responses = {
        "entry/5/event/2": {"picks": [{"element": 1}]},
        "element-summary/1": {"fixtures": []},
        "event/38/live": {"elements": {}},
        f"draft/{league_id}/choices": {"choices": []},
    }
    make_mock_service(
        tmp_path / "a mirror", {"entry/5/event/1": "Try later.", **fixed_responses}
    )
    retry_report_df = download.fetch_backlog(spark, target, service, as_files=True)
    assert Counter(collect_sorted_rows(retry_report_df, "status", "verdict")) == {
        (200, "valid"): 4,
        (404, "empty"): missing_count - 3,
    }
    assert landing_signature(spark, target) != signature
    download.download_leagues(spark, [league_id], service, target, as_files=True)
    for source in (target, target / "landed"):
        picks_df = extract.ingest_picks(spark, source)
        assert collect_sorted_rows(picks_df, "league_id", "event", "element") == [
            (league_id, 1, 7),
            (league_id, 2, 1),
        ]


def test_replay_uses_recorded_responses_and_keeps_landed_file_on_failure(
    spark, tmp_path
):
    def replay_fetches(*recorded_files: tuple, resume: bool = False) -> list[tuple]:
        members = [
            {"id": 1, "league_id": 1, "entry_id": 5},
            {"id": 2, "league_id": 2, "entry_id": 5},
        ]
        source = write_tables(
            tmp_path / "in",
            league_entries=members,
            league_files=make_file_rows(*recorded_files),
        )
        report_df = download.fetch_api_documents(
            spark, source, tmp_path, leagues=[1], last_gameweek=2, resume=resume
        )
        return collect_sorted_rows(
            report_df.where("file_name LIKE 'manager%'"),
            "file_name",
            "status",
            "item_count",
        )

    valid_file = ("a/manager_5.json", {"history": [{}, {}]})
    malformed_file = ("b/manager_5.json", "<html>")
    other_rows = [
        ("manager_5_1.json", "empty", None),
        ("manager_5_2.json", "missing", None),
    ]
    assert replay_fetches(malformed_file, valid_file, ("manager_5_1.json", None)) == [
        ("manager_5.json", "valid", 2),
        *other_rows,
    ]
    assert replay_fetches(valid_file, malformed_file)[0] == (
        "manager_5.json",
        "malformed",
        None,
    )
    assert replay_fetches(malformed_file, ("manager_5_1.json", ""), resume=True) == [
        ("manager_5.json", "valid", 2),
        *other_rows,
    ]
    assert [
        json.loads(path.read_text()) for path in (tmp_path / "landed").rglob("*.json")
    ] == [valid_file[1]]


@pytest.fixture
def connections(monkeypatch) -> Mock:
    """Mock ``http.client.HTTPSConnection`` so that no sockets are opened."""
    monkeypatch.setattr(client, "HTTPSConnection", Mock())
    return client.HTTPSConnection


def response(status: int | None, location: str | None = None) -> Mock | OSError:
    if status is None:
        return ConnectionResetError()
    return Mock(status=status, read=lambda: "é".encode(), getheader=lambda _: location)


@pytest.mark.parametrize(
    "statuses, expected, opened",
    [
        ([None, 429, 200], ((200, "é"), 3), 2),
        ([404, 200], ((404, None), 1), 1),
        ([503] * 9, ((503, None), 4), 1),
    ],
)
def test_retries_only_transient_errors_and_reconnects_only_after_disconnect(
    connections, statuses, expected, opened
):
    connections.return_value.getresponse.side_effect = map(response, statuses)
    service = WebService("https://game.example/api/", backoff=0)
    assert service.ask(service.connect(), "game") == expected
    assert connections.call_count == opened
    connections.return_value.request.assert_called_with("GET", "/api/game")


def test_follows_redirects_up_to_limit(connections):
    redirect_loop = [response(302, "a")] * 6
    connections.return_value.getresponse.side_effect = [
        response(301, "b?c=1"),
        response(200),
        *redirect_loop,
    ]
    connection = WebService("https://game.example").connect()
    assert connection.get("https://game.example/a") == (200, "é")
    connections.return_value.request.assert_called_with("GET", "/b?c=1")
    assert connection.get("https://game.example/a") == (302, None)


@pytest.mark.parametrize("address", ["ftp://game.example", "mirror"])
def test_unsupported_url_scheme_fails_fast(address):
    with pytest.raises(ValueError, match="scheme"):
        WebService(address)


def test_download_batches_cover_manifest_exactly_once(spark):
    manifest_df = build_game_manifest(spark)
    service = WebService("https://game.example", documents_per_commit=15)
    batches = [
        collect_sorted_rows(batch_df, "path")
        for batch_df in split_manifest(manifest_df, service)
    ]
    assert len(batches) == 3 and sorted(sum(batches, [])) == collect_sorted_rows(
        manifest_df, "path"
    )


def test_manifest_filters_by_manager_and_gameweek(spark, awkward):
    manifest_df = download.document_manifest(
        spark, awkward, managers=[20], first_gameweek=36, last_gameweek=37
    )
    file_names = {
        name
        for _, name in collect_sorted_rows(manifest_df)
        if name.startswith(("manager", "gw"))
    }
    stems = ["manager_20", "manager_20_36", "manager_20_37", "gw_36", "gw_37", "gw_38"]
    assert file_names == {f"{stem}.json" for stem in stems}
