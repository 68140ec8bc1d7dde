"""Generate a small season of edge-case data that satisfies only the tables' guaranteed constraints.

All names, error pages and malformed documents are synthetic.
"""

import csv
import io
import json
import random
from datetime import timedelta
from itertools import count

from tests.support.tables import SEASON_START
from touchline.sources.schemas import (
    MANAGER_NAME_COLUMNS,
    MATCH_STAT_COLUMNS,
    SEASON_STAT_COLUMNS,
)

NAMES = [
    "AB",
    "AB",
    " ab ",
    "",
    None,
    "None",
    "null",
    "Åö😀",
    'a,"b"',
    "x\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#1",
]
EVENTS = [0, 1, 2, 3, 5, 6, 7, 8, 9, 38, 39]
LEAGUES = {
    1: [10, 11, 12, 13, 14, 15, 16],
    2: [10, 20, 21],
    3: [30],
    2**40: [2**53 + 1, 41],
}
ELEMENTS = [*range(1, 41), 2**35]
FAILED_BODIES = [
    None,
    "",
    " \r\n\t",
    "<html>down</html>",
    '"busy"',
    "null",
    "[]",
    "7",
    '{"error": "x"}',
    '{"a":',
]


class _SeasonGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = count(2**33)

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value, probability: float = 0.85):
        return value if self.random.random() < probability else None

    def arrival(self, event: int):
        return SEASON_START + timedelta(
            days=7 * min(event, 10) + self.pick(0, 0, 0, 7, 14)
        )

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 50) + rows[:1] * 30
        )
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def squads(self, probability: float):
        for league, entries in LEAGUES.items():
            for entry in entries:
                for event in EVENTS:
                    if self.random.random() < probability:
                        yield {"league_id": league, "entry": entry, "event": event}

    def figures(self, columns) -> dict:
        integer_stats = {
            name: self.maybe(self.random.randint(-2, 6)) for name in columns
        }
        return {
            **integer_stats,
            "ict_index": self.maybe(self.random.randint(0, 99) / 10),
        }

    def elements(self) -> list[dict]:
        return [
            {
                "id": element,
                "web_name": self.pick(*NAMES),
                "team": self.pick(1, 2, 3, 9, None),
                "element_type": self.pick(1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 6, 9, None),
                "news": self.pick(*NAMES),
                **self.figures(SEASON_STAT_COLUMNS),
            }
            for element in ELEMENTS[2:]
        ]

    def matches(self) -> list[dict]:
        player_weeks = [
            (element, event)
            for element in ELEMENTS[1:-2]
            for event in EVENTS
            if event != 7
        ]
        appearances = [
            player_week
            for player_week in player_weeks
            for _ in range(self.pick(0, 1, 1, 1, 1, 2, 3))
        ]
        self.random.shuffle(appearances)
        return [
            {
                "id": row_id,
                "element": element,
                "event": event,
                "detail": self.pick(*NAMES),
            }
            | self.figures(MATCH_STAT_COLUMNS)
            | {"total_points": self.random.randint(-3, 6)}
            for row_id, (element, event) in enumerate(appearances)
        ]

    def members(self) -> list[dict]:
        member_keys = [
            (league, entry)
            for league, entries in LEAGUES.items()
            for entry in entries
            if entry not in (16, 21)
        ]
        return [
            {
                "id": next(self.ids),
                "league_id": league,
                "entry_id": entry,
                "waiver_pick": self.maybe(1),
            }
            | {
                name: self.pick(*NAMES)
                for name in (*MANAGER_NAME_COLUMNS, "short_name")
            }
            for league, entry in [*member_keys, (1, 11), (1, None), (2, 29), (4, None)]
        ]

    def picks(self) -> list[dict]:
        rows = []
        for squad in self.squads(0.85):
            slots = self.pick(
                *[range(1, 16)] * 5, range(1, 9), range(0, 18), range(12, 14)
            )
            elements = self.random.sample(
                ELEMENTS[squad["entry"] % 3 * 8 :][:25], len(slots)
            )
            elements[-1] = self.pick(elements[-1], elements[-1], elements[0])
            fetched_at = self.arrival(squad["event"])
            rows += [
                {**squad, "slot": s, "element": e, "fetched_at": fetched_at}
                for s, e in zip(slots, elements)
            ]
        return self.with_copies(rows)

    def scores(self) -> list[dict]:
        rows = []
        for squad in self.squads(0.85):
            is_blank = squad["event"] == 7 or (squad["league_id"], squad["event"]) == (
                2,
                3,
            )
            points = 0 if is_blank else self.pick(-3, 0, 0, 3, 3, 4, 9, 12, 40)
            totals = {
                "points": points,
                "total_points": self.pick(points, 10, 20),
                "rank": self.maybe(1, 0.3),
            }
            rows.append(
                {
                    "id": next(self.ids),
                    **squad,
                    **totals,
                    "fetched_at": self.arrival(squad["event"]),
                }
            )
        return self.with_copies(rows)

    def request_time(self) -> str | None:
        time = SEASON_START + timedelta(
            minutes=30 * self.random.randint(0, 40), microseconds=self.pick(0, 0, 1)
        )
        invalid_times = [
            None,
            "",
            "2025-02-30T10:00:00Z",
            f"{time}Z",
            time.isoformat(),
            "2025-08-01T00:00:00.1234567Z",
        ]
        return self.pick(
            *[f"{time.isoformat()}Z"] * 30, f"{time.isoformat()}Z\n", *invalid_times
        )

    def transactions(self) -> list[dict]:
        rows = [
            {
                **squad,
                "element_in": self.pick(*ELEMENTS[:2], *ELEMENTS[16:22]),
                "element_out": self.pick(*ELEMENTS[15:22]),
                "kind": self.pick("w", "w", "w", "w", "f", "f", "W", ""),
                "result": self.pick("a", "a", "a", "a", "di", "di", "do", "A", None),
                "priority": self.maybe(self.random.randint(-1, 4)),
                "added": self.request_time(),
                "fetched_at": self.arrival(squad["event"]),
            }
            for squad in self.squads(0.7)
            for _ in range(self.random.randint(1, 5))
            if squad["entry"] != 15
        ]
        self.random.shuffle(rows)
        return self.with_copies([{"id": next(self.ids), **row} for row in rows])

    def choices(self) -> list[dict]:
        return [
            {
                "id": next(self.ids),
                "league_id": league,
                "entry": entry,
                "element": self.maybe(self.pick(1, *ELEMENTS[12:32])),
                "round": draft_round,
                "pick": 1,
                "overall_pick": self.random.randint(1, 9),
                "was_auto": self.pick(True, False, None),
                "entry_name": self.pick(*NAMES),
                "player_last_name": self.pick(*NAMES),
            }
            for league, entries in LEAGUES.items()
            for entry in entries
            for draft_round in range(1, 8)
            if entry != 14
        ]

    def fixtures(self) -> list[dict]:
        events = (None, *range(5, 12), 38)
        return [
            {
                "id": row_id,
                "event": self.pick(*events),
                "team_h": self.pick(1, 2, 3),
                "team_a": self.pick(1, 2, 3, 9),
            }
            for row_id in range(30)
        ]

    def as_sent(self, rows: list[dict], **filters) -> list[dict]:
        """Format matching rows as API payload items, with missing or null fields, quoted floats and one duplicate."""
        matching_rows = [row for row in rows if filters.items() <= row.items()][:40]
        items = [
            {
                name: str(value) if isinstance(value, float) else value
                for name, value in row.items()
                if name not in ("league_id", "fetched_at")
                and (value is not None or self.maybe(1, 0.5))
            }
            for row in matching_rows
        ]
        return items + items[:1]

    def fetched(self, league: int | None, path: str, *versions: dict) -> list[dict]:
        """Return one row per version plus random failed fetches. Neither timestamp nor ID alone determines order."""
        bodies = [
            json.dumps(
                v, indent=self.pick(None, 2), ensure_ascii=self.pick(True, False)
            )
            for v in versions
        ]
        malformed = [
            bodies[0][:-1],
            bodies[0] + " x",
            bodies[0] * 2,
            f"[{bodies[0]}]",
            f'{{"cached": {bodies[0]}}}',
        ]
        failures = self.random.sample(FAILED_BODIES + malformed, self.pick(0, 0, 1, 2))
        return [
            {
                "file_id": next(self.ids),
                "league_id": league,
                "path": path,
                "fetched_at": SEASON_START + timedelta(hours=self.pick(0, 1, 2)),
                "body": body,
            }
            for body in bodies + failures
        ]

    def game_files(self, tables: dict) -> list[dict]:
        bootstrap = {
            name: self.as_sent(tables[name])
            for name in ("elements", "teams", "element_types")
        }
        bootstrap |= {
            "events": {"data": [{"id": 1}], "next": None},
            "fixtures": {"9": []},
            "settings": {"a": {}},
        }
        bootstrap |= {
            "stat_names": ["a", "b"],
            "notices": [],
            "version": 2,
            "mixed": [1, None, {"b c": 1}, {}],
        }
        fixture = {
            "id": 1,
            "event": None,
            "kickoff_time": "2025-08-01T12:00:00Z",
            "is_home": True,
            "team_h": 2,
        }
        live_stats = {
            str(n): {"stats": {"total_points": n % 7 - 1, "minutes": n % 3 * 45}}
            for n in ELEMENTS[2:]
        }
        live_stats |= {"1": {"stats": None}, "02": {"stats": {"total_points": 50}}}
        documents = [
            (
                "summary/overall_game_status.json",
                {"current_event": 3},
                {"current_event": 4},
            ),
            ("summary/current_event_status.json", {}),
            ("top_scorers.json", {"1": None}, {"2": []}),
            ("summary/bootstrap.json", bootstrap),
            ("summary/Bootstrap.json", bootstrap),
            ("player/player_N.json", {"fixtures": [fixture]}),
            ("player/player_1.json\n", {"fixtures": [fixture]}),
            (
                "gw_info/gw_1.json",
                {"elements": live_stats, "fixtures": [fixture, None, {}]},
            ),
            ("gw_info/gw_002.json", {"elements": None, "fixtures": fixture}),
            ("gw_info/gw_3.json", {"elements": live_stats, "fixtures": "[{}]"}),
            (
                "gw_info/gw_4.json",
                {"elements": {}, "fixtures": [7, fixture, [fixture]]},
            ),
        ]
        for element in ELEMENTS:
            history = [
                {**item, "element": 1}
                for item in self.as_sent(tables["player_history"], element=element)
            ]
            fixtures = self.pick([], None, [fixture])
            documents.append(
                (
                    f"player/player_{element}.json",
                    {"fixtures": fixtures, "history": history},
                )
            )
        return [row for document in documents for row in self.fetched(None, *document)]

    def ownership(self, entries: list[int]) -> dict:
        owners = [
            {
                "element": self.pick(None, *ELEMENTS[:6]),
                "owner": self.pick(None, *entries),
            }
            for _ in range(8)
        ]
        return {"element_status": self.pick(owners, owners, owners, [], None)}

    def squad_document(self) -> dict:
        picks = [
            {
                "element": self.maybe(self.pick(*ELEMENTS), 0.95),
                "position": self.pick(*[slot] * 12, 12, None),
            }
            for slot in range(1, 16)
        ]
        subs = [
            {
                "element_in": self.maybe(self.pick(*ELEMENTS)),
                "element_out": self.pick(*ELEMENTS),
                "event": 99,
            }
        ]
        return {
            "picks": self.pick(picks, picks, picks + picks[-1:], [], None),
            "subs": self.pick(None, subs, subs * 2),
        }

    def league_files(self, tables: dict) -> list[dict]:
        rows = []
        updated_rows = [
            row | {"result": self.pick(row["result"], "a")}
            for row in tables["league_transactions"]
        ]
        deduplicated = list({row["id"]: row for row in updated_rows}.values())
        scores = self.scores()
        for league, entries in [*LEAGUES.items(), (5, [50])]:
            folder = "division_7/" if league == 1 else ""
            new_row = {
                "id": next(self.ids),
                "entry": entries[0],
                "event": 2,
                "kind": "w",
            }
            trade = {
                "id": 1,
                "offered_entry": self.maybe(entries[0]),
                "state": self.pick("p", "", None),
            }
            details = {
                "league": self.maybe({"name": self.pick(*NAMES), "start_event": 1})
            }
            details["league_entries"] = self.as_sent(
                tables["league_entries"], league_id=league
            )
            documents = [
                (
                    "league/transactions.json",
                    {
                        "transactions": [
                            *self.as_sent(deduplicated, league_id=league),
                            new_row,
                            {},
                        ]
                    },
                ),
                ("league/league_manager_details.json", details),
                (
                    "league/player_ownership.json",
                    *[self.ownership(entries) for _ in range(5)],
                ),
                ("other/player_ownership.json", *[self.ownership(entries)] * 2),
                (
                    "initial_draft_picks.json",
                    {
                        "choices": self.as_sent(
                            tables["draft_choices"], league_id=league
                        )
                    },
                ),
                (
                    "league/current_trades.json",
                    {
                        "trades": [
                            trade | {"items": i} for i in ([{}, {}], [], None, {})
                        ]
                    },
                ),
                ("league/notes.json", {}),
                ("../up/notes 1.json", {}),
            ]
            for entry in entries:
                history = [
                    *self.as_sent(scores, league_id=league, entry=entry),
                    {"entry": entry, "event": 20},
                ]
                profile = self.maybe(
                    {
                        "id": entry,
                        "name": self.pick(*NAMES),
                        "league_set": [league],
                        "new": [1],
                    }
                )
                documents.append(
                    (
                        f"manager/manager_{entry}.json",
                        {"history": history, "entry": profile},
                    )
                )
                for subfolder, event in [
                    ("a", 1),
                    ("a", 2),
                    ("b", 2),
                    ("a", "03"),
                    ("a", 20),
                ]:
                    versions = [self.squad_document() for _ in range(self.pick(1, 2))]
                    documents.append(
                        (f"{subfolder}/manager_{entry}_{event}.json", *versions)
                    )
                documents.append(
                    (f"a/manager_{entry}_4.json", {"error": "not started"})
                )
            rows += [
                row
                for path, *versions in documents
                for row in self.fetched(league, folder + path, *versions)
            ]
        return rows

    def export(self, rows: list[dict]) -> str:
        columns = [
            name
            for name in [*rows[0], "note"]
            if name not in ("league_id", "fetched_at")
        ]
        columns = self.random.sample(columns, len(columns) - 1)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.pick("\n", "\r\n"))
        writer.writerow(["", *columns])
        for index, row in enumerate(rows[:25]):
            cells = [
                self.pick(
                    *[row.get(name)] * 12, f"{row.get(name)}.0", "#ERR", " 1", "1.5"
                )
                for name in columns
            ]
            writer.writerow(
                self.pick(*[[index, *cells]] * 9, cells, [index, *cells, ""])
            )
        return self.pick("", "\N{BYTE ORDER MARK}") + self.pick(
            buffer.getvalue(), buffer.getvalue().rstrip("\r\n")
        )

    def csv_extracts(self, tables: dict) -> list[dict]:
        names = {
            "league_transactions": "transactions_transactions",
            "draft_choices": "initial_draft_picks_choices",
        }
        return [
            {
                "file_id": next(self.ids),
                "league_id": league,
                "path": f"league/{name}.csv",
                "body": body,
            }
            for table, name in names.items()
            for league in LEAGUES
            for body in [
                self.export(
                    [row for row in tables[table] if row["league_id"] == league]
                ),
                self.pick(None, "", ",id,entry\r\n"),
            ]
        ]


def make_edge_case_season(seed: int = 1) -> dict[str, list[dict]]:
    generator = _SeasonGenerator(seed)
    positions = ["GKP", "DEF", "MID", "FWD", "gkp", "MID"]
    tables = {
        "teams": [
            {"id": i, "name": name, "short_name": name[:2]}
            for i, name in enumerate(["Ash", "Ash", "ash "], 1)
        ],
        "element_types": [
            {"id": i, "singular_name": name, "singular_name_short": name}
            for i, name in enumerate(positions, 1)
        ],
        "elements": generator.elements(),
        "player_history": generator.matches(),
        "league_entries": generator.members(),
        "manager_picks": generator.picks(),
        "manager_history": generator.scores(),
        "league_transactions": generator.transactions(),
        "draft_choices": generator.choices(),
    }
    file_tables = {
        name: getattr(generator, name)(tables)
        for name in ("game_files", "league_files", "csv_extracts")
    }
    return tables | file_tables | {"fixture_list": generator.fixtures()}
