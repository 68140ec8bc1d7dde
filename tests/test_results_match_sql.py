"""Test every entry point against its reference SQL on realistic, edge-case, skewed and empty input."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.support.catalog import REFERENCE_SQL
from tests.support.compare import assert_same_rows, run_sql
from touchline.plans import (
    charts,
    draft,
    leaderboards,
    live,
    managers,
    merges,
    season,
    squads,
    tallies,
    transfers,
)

SKEW_HANDLING_JOBS = [
    managers.manager_summary,
    managers.manager_statistics,
    managers.league_standings,
    managers.all_play_record,
    squads.bench_points,
    squads.lineup_efficiency,
    squads.ownership_snapshot_changes,
    transfers.waiver_summary,
    transfers.transfer_regret,
    draft.draft_review,
    draft.replacement_chains,
    charts.rank_race,
    tallies.weekly_medians,
    tallies.transfer_variety,
    leaderboards.transfer_activity_ranks,
]
STATEFUL_JOBS = [
    season.season_refresh,
    merges.transactions_merge,
    merges.manager_summary_refresh,
    live.stream_standings,
    live.stream_picks_ingest,
    live.stream_live_scores,
]


class JobCase(NamedTuple):
    job: object
    folder: str
    session: str = "spark"

    def __str__(self) -> str:
        return f"{self.job.__name__}-{self.folder}-{self.session}"


CASES = [
    *[
        JobCase(job, folder)
        for job in REFERENCE_SQL
        for folder in ("medium_season", "awkward")
    ],
    *[JobCase(job, "awkward", "cramped") for job in SKEW_HANDLING_JOBS],
    *[JobCase(job, "empty_season") for job in STATEFUL_JOBS],
]


@pytest.fixture(scope="module")
def results(request):
    """Submit all selected cases to a thread pool up front, since a single small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job_and_reference_sql(job, session, folder):
        return job(session, folder).toArrow(), run_sql(folder, REFERENCE_SQL[job])

    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(
            run_job_and_reference_sql,
            case.job,
            *map(request.getfixturevalue, (case.session, case.folder)),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=str)
def test_result_matches_sql(results, case):
    actual, expected = results[case].result()
    assert_same_rows(actual, expected)
    # The edge-case season is complete, so the fixture outlook has no upcoming gameweeks.
    expect_empty = case.folder == "empty_season" or case == JobCase(
        squads.squad_fixture_outlook, "awkward"
    )
    assert (actual.num_rows == 0) == expect_empty
