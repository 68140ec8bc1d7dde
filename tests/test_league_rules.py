"""Tests for error-prone league rules, using hand-computed expected values."""

import random

import pytest

from tests.support.compare import collect_sorted_rows
from touchline.analytics import audits, transfers

FULL_SQUAD = {
    "GKP": [9, 6],
    "DEF": [8, 7, 2, 1, 0],
    "MID": [10, 5, 4, 3, -1],
    "FWD": [12, 6, 2],
}


@pytest.fixture
def entries(table):
    return table(
        "league_entries",
        "id entry_id short_name",
        [(1, 1, "AB"), (2, 2, "AB"), (3, 3, None)],
    )


@pytest.fixture
def transactions(table):
    """Return a factory that builds gameweek 1 transactions from ``(entry, kind, result, count)`` tuples."""

    def build_transactions(*groups):
        rows = [group[:3] for group in groups for _ in range(group[3])]
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
        return table(
            "league_transactions",
            "id entry kind result",
            rows_with_ids,
            event=1,
            added="2025-08-01T00:00:00Z",
        )

    return build_transactions


def test_waiver_ratios_round_half_to_even(transactions, entries):
    claims_df = transactions(
        (1, "w", "a", 1),
        (1, "w", "di", 3),
        (1, "w", "do", 4),
        (2, "w", "a", 23),
        (2, "w", "di", 17),
        (3, "f", "a", 1),
    )
    summary_df = transfers.summarize_waivers(claims_df, entries)
    assert collect_sorted_rows(
        summary_df, "entry", "failed", "accepted_ratio", "rejected_ratio"
    ) == [
        (1, 7, 0.12, 0.75),
        (2, 17, 0.57, 0.42),
        (3, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "keep_zero, expected", [(False, [(1, 2, 0.5)]), (True, [(1, 2, 0.5), (2, 1, 0.0)])]
)
def test_keep_zero_includes_managers_without_successful_transfers(
    transactions, entries, keep_zero, expected
):
    claims_df = transactions(
        (1, "w", "a", 1), (1, "w", "di", 1), (1, "w", None, 1), (2, "w", "di", 1)
    )
    rates_df = transfers.compute_success_rates(claims_df, entries, keep_zero).where(
        "level = 'entry'"
    )
    assert (
        collect_sorted_rows(
            rates_df, "entry", "attempted_transfers", "successful_proportion"
        )
        == expected
    )


def test_orphan_player_key_is_counted_once_per_squad(table, entries):
    picks_df = table(
        "manager_picks",
        "entry event",
        [(1, 1), (1, 1), (1, 2), (2, 1), (9, 1)],
        slot=3,
        element=99,
    )
    assert collect_sorted_rows(
        audits.find_orphan_keys(
            {"manager_picks": picks_df}, table("elements", "id", [(7,)]), entries
        )
    ) == [
        ("manager_picks.element", 1, 99, 4),
        ("manager_picks.entry", 1, 9, 1),
    ]
