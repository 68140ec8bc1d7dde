"""Game rules, key columns and domain terminology.

An *element* is a player, an *event* is a gameweek and an *entry* is a manager's team.
"""

from typing import NamedTuple

LEAGUE_KEY = ["league_id"]
LEAGUE_WEEK_KEY = ["league_id", "event"]
MANAGER_KEY = ["league_id", "entry"]
SQUAD_KEY = ["league_id", "entry", "event"]
# Used to group picks. Spark sorts fastest on the first key, and entry has much higher cardinality than league_id.
SQUAD_PARTITION_KEY = ["entry", "league_id", "event"]
PLAYER_WEEK_KEY = ["element", "event"]

GAMEWEEKS = 38
GAMEWEEK_COLUMNS = {event: f"gw_{event}" for event in range(1, GAMEWEEKS + 1)}
SQUAD_SIZE = 15
STARTERS = 11


class Quota(NamedTuple):
    """Minimum and maximum number of slots for one category in a selection."""

    minimum: int
    maximum: int


# Minimum and maximum number of players per position in a valid lineup.
POSITION_QUOTAS = {
    "GKP": Quota(1, 1),
    "DEF": Quota(3, 5),
    "MID": Quota(2, 5),
    "FWD": Quota(1, 3),
}

# API codes for transaction kinds and results.
WAIVER = "w"
FREE_AGENT = "f"
ACCEPTED = "a"
IN_UNAVAILABLE = "di"
OUT_UNAVAILABLE = "do"
RESULT_NAMES = {
    ACCEPTED: "accepted",
    IN_UNAVAILABLE: "in_unavailable",
    OUT_UNAVAILABLE: "out_unavailable",
}
