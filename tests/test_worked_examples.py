"""Small test cases with hand-computed expected results, independent of both the jobs and their SQL."""

import pytest

from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_file_rows, write_tables
from touchline.plans import audits, draft, managers, players, squads, transfers

POSITIONS = [
    {"id": n, "singular_name_short": name}
    for n, name in enumerate(["GKP", "DEF", "MID", "FWD"], 1)
]
# Players 1 to 15: two goalkeepers, five defenders, five midfielders and three forwards, with their points.
TYPES = [1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4]
POINTS = [9, 6, 8, 7, 2, 1, 0, 10, 5, 4, 3, -1, 12, 6, 2]


def rows(columns: str, *values: tuple, **constants) -> list[dict]:
    return [
        {"id": row_id, "league_id": 1, **constants, **dict(zip(columns.split(), row))}
        for row_id, row in enumerate(values, 1)
    ]


FULL_SQUAD_TABLES = {
    "element_types": POSITIONS,
    "elements": rows("element_type", *zip(TYPES)),
    "player_history": rows("element total_points", *enumerate(POINTS, 1), event=1),
}


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_league_standings(result):
    consecutive_scores = [(1, event, 10 * event, 100) for event in range(1, 7)]
    sparse_scores = [(2, 1, 10, 10), (2, 6, 61, 100), (3, 7, 0, 40), (9, 2, 99, 999)]
    assert result(
        managers.league_standings,
        manager_history=rows(
            "entry event points total_points", *consecutive_scores, *sparse_scores
        )
        * 2,
        league_entries=rows("entry_id short_name", (1, "A"), (2, "B"), (3, None)),
    ) == [
        (1, 1, "A", 6, 100, 1.5, 0, 5, 40),
        (1, 2, "B", 6, 100, 1.5, 0, 2, 35.5),
        (1, 3, None, 7, 40, 3, 60, 0, 0),
    ]


def test_contested_waivers(result):
    claims = [
        (1, 7, "w", "di"),
        (2, 7, "w", "a"),
        (1, 7, "w", "a"),
        (3, 7, "w", "di"),
        (4, 7, "f", "di"),
    ]
    claims += [
        (1, 8, "w", "a"),
        (1, 8, "w", "di"),
        (1, 9, "w", None),
        (2, 9, "w", "do"),
    ]
    assert result(
        transfers.contested_waivers,
        league_transactions=rows("entry element_in kind result", *claims, event=1) * 2,
        player_history=rows(
            "element event total_points", (7, 1, 4), (7, 1, 3), (9, 2, 8)
        ),
    ) == [(1, 1, 7, 4, 3, 2, 1, 7), (1, 1, 9, 2, 2, None, 0, 0)]


def test_lineup_efficiency(result):
    optimal_order = [1, 3, 4, 5, 8, 9, 10, 11, 13, 14, 15, 2, 6, 7, 12]
    lineups = {1: range(1, 16), 2: optimal_order, 3: [1, 2], 4: [12]}
    picks = [
        (entry, *pick)
        for entry, lineup in lineups.items()
        for pick in enumerate(lineup, 1)
    ]
    assert result(
        squads.lineup_efficiency,
        manager_picks=rows("entry slot element", *picks, event=1),
        **FULL_SQUAD_TABLES,
    ) == [
        (1, 1, 1, 55, 68, 0, 55 / 68, 1),
        (1, 2, 1, 68, 68, 1, 1, 2.5),
        (1, 3, 1, 15, 9, 1, 15 / 9, 4),
        (1, 4, 1, -1, -1, 1, None, 2.5),
    ]


def test_best_free_agent_lineup(result):
    picks = rows(
        "league_id slot element", (1, 1, 1), (1, 15, 13), (2, 1, 99), entry=1, event=1
    )
    assert result(
        squads.best_free_agent_lineup, manager_picks=picks, **FULL_SQUAD_TABLES
    ) == [
        (1, 1, 13, 11, 54, "2,3,4,5,6,8,9,10,11,14,15"),
        (2, 1, 15, 11, 68, "1,3,4,5,8,9,10,11,13,14,15"),
    ]


def test_draft_position_value(result):
    choices = [
        (1, 1, 1, True),
        (2, 1, 2, None),
        (2, 1, 9, False),
        (1, 2, 4, True),
        (2, 2, 5, True),
        (1, 3, 2, False),
    ]
    assert result(
        draft.draft_position_value,
        draft_choices=rows(
            "league_id element overall_pick was_auto",
            *choices,
            (1, None, 1, True),
            (1, 9, 1, True),
        ),
        elements=rows(
            "web_name total_points", ("A", 10), ("B", 50), ("C", None), ("D", 99)
        ),
    ) == [
        (1, "A", 3, 2, 1, 4, 2, 10, 1.5, 2, -0.5),
        (2, "B", 2, 2, 2, 4.5, 4.5, 50, 3, 1, 2),
        (3, "C", 1, 1, 0, 2, 2, None, 1.5, None, None),
    ]


def test_player_ownership_rates(result):
    picks = [
        (1, 1, 1, 11, 1),
        (1, 1, 1, 12, 1),
        (1, 2, 1, 12, 1),
        (2, 1, 1, 1, 99),
        (1, 1, 3, 1, 1),
    ]
    assert result(
        players.player_ownership_rates,
        manager_picks=rows("league_id entry event slot element", *picks) * 2,
        elements=rows("web_name", ("A",), ("B",)),
    ) == [
        (1, 1, "A", 1, 2, 1, 0.5, None),
        (1, 3, "A", 1, 1, 1, 1, 0.5),
        (2, 1, "B", 0, 0, 0, 0, None),
        (2, 3, "B", 0, 0, 0, 0, 0),
    ]


def test_ownership_snapshot_changes(result):
    def make_snapshot(*owners: tuple) -> tuple:
        return "player_ownership.json", {
            "element_status": rows("element owner", *owners)
        }

    updated = make_snapshot((1, 6), (3, 9), (3, 7), (4, 5), (None, 1))
    files = make_file_rows(
        make_snapshot((1, 5), (2, 5), (3, None), (4, 5)),
        ("player_ownership.json", {}),
        updated,
        updated,
    )
    expected = [
        (3, 1, 1, 5, 6, "moved"),
        (3, 2, 1, 5, None, "released"),
        (3, 3, 1, None, 7, "signed"),
    ]
    assert result(squads.ownership_snapshot_changes, league_files=files) == expected


def test_auto_sub_gains(result):
    def make_file(name: str, *substitutions: tuple) -> tuple:
        return f"manager_{name}.json", {
            "picks": [],
            "subs": rows("element_in element_out", *substitutions),
        }

    files = [
        make_file("5_1", (2, 1)),
        make_file("5_1", (1, 2), (1, 2)),
        make_file("5_2", (None, 1)),
        make_file("6_1"),
    ]
    assert result(
        squads.auto_sub_gains,
        league_files=make_file_rows(
            *files, ("manager_7_1.json", {"picks": [], "subs": {}})
        ),
        player_history=rows(
            "element event total_points", (1, 1, 2), (1, 1, 3), (2, 1, 1), (1, 2, 6)
        ),
    ) == [(1, 5, 3, 2, 2, 4)]


def test_manager_score_reconciliation(result):
    assert result(
        audits.manager_score_reconciliation,
        manager_history=rows(
            "event points total_points",
            (1, 5, 5),
            (2, 4, 9),
            (4, 3, 20),
            (5, 1, 13),
            entry=1,
        )
        * 2,
        manager_picks=rows(
            "event slot element", (1, 11, 1), (1, 12, 2), (2, 1, 1), entry=1
        )
        * 2,
        player_history=rows("element total_points", (1, 2), (1, 3), (2, 9), event=1),
    ) == [(1, 1, 2, 4, 0, 9, 9, True, False), (1, 1, 4, 3, None, 20, 12, False, True)]


def test_player_points_reconciliation(result):
    assert result(
        audits.player_points_reconciliation,
        elements=rows("total_points", (5,), (4,), (None,), (0,)),
        player_history=rows(
            "element total_points", (1, 2), (1, 3), (2, 6), (9, 1), event=1
        ),
    ) == [
        (1, 5, 2, 5, 0, "ok"),
        (2, 4, 1, 6, -2, "differs"),
        (3, None, 0, 0, None, "no_total"),
        (4, 0, 0, 0, 0, "no_history"),
        (9, None, 1, 1, None, "unlisted"),
    ]


def test_squad_fixture_outlook(result):
    # Both goalkeepers play for team 1; all other players play for team 2.
    picks = [
        *((1, 35, n, n) for n in range(1, 16)),
        (2, 3, 1, 3),
        (2, 30, 1, 1),
        (2, 30, 2, 1),
        (2, 30, 3, 99),
    ]
    assert result(
        squads.squad_fixture_outlook,
        manager_picks=rows("entry event slot element", *picks),
        element_types=POSITIONS,
        elements=rows(
            "element_type team",
            *((element_type, min(element_type, 2)) for element_type in TYPES),
        ),
        fixture_list=rows(
            "event team_h team_a",
            (35, 1, 2),
            (36, 1, 2),
            (36, 3, 1),
            (37, 2, 2),
            (None, 1, 2),
        ),
    ) == [
        *[
            (1, 1, 36, 17, 0, 2, True),
            (1, 1, 37, 13, 2, 0, False),
            (1, 1, 38, 0, 15, 0, False),
        ],
        *[
            (1, 2, 36, 2, 1, 1, False),
            (1, 2, 37, 0, 2, 0, False),
            (1, 2, 38, 0, 2, 0, False),
        ],
    ]
