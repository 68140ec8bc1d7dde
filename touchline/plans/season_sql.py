"""DuckDB reference queries for the season pipeline, computed from landed documents only."""

from touchline.plans import extract_sql
from touchline.plans.managers_sql import MANAGER_SUMMARY
from touchline.plans.wrangle_sql import ANALYSIS_CONTROL_TOTALS

LANDED_MANAGER_SUMMARY = f"""
WITH manager_history AS ({extract_sql.MANAGER_HISTORY}),
manager_picks AS ({extract_sql.MANAGER_PICKS}),
player_history AS (SELECT DISTINCT * FROM ({extract_sql.PLAYER_HISTORY})),
league_transactions AS ({extract_sql.LEAGUE_TRANSACTIONS}),
league_entries AS ({extract_sql.LEAGUE_ENTRIES})
{MANAGER_SUMMARY}
"""


def _clean_rows_sql(
    source_sql: str, string_columns: str, key_columns: str, required_columns: str = ""
) -> str:
    """Build a subquery that converts empty strings in ``string_columns`` to null and deduplicates the rows.

    It then drops rows with a null key or required column, followed by all rows that still share a key.
    """
    nullif_exprs = ", ".join(
        f"nullif({name}, '') AS {name}" for name in string_columns.split()
    )
    not_null_condition = " AND ".join(
        f'"{name}" IS NOT NULL' for name in f"{key_columns} {required_columns}".split()
    )
    return f"""(
    FROM (SELECT DISTINCT * {f"REPLACE ({nullif_exprs})" if nullif_exprs else ""} FROM ({source_sql}))
    WHERE {not_null_condition} QUALIFY count(*) OVER (PARTITION BY {", ".join(key_columns.split())}) = 1
)"""


_MEMBER_NAME_COLUMNS = "entry_name player_first_name player_last_name"
_POSITION_NAME_COLUMNS = "singular_name singular_name_short"
_SQUAD_KEY = "league_id entry event"
HANDED_OVER_CONTROL_TOTALS = f"""
WITH teams AS {_clean_rows_sql(extract_sql.TEAMS, "name short_name", "id", "name short_name")},
element_types AS {_clean_rows_sql(extract_sql.ELEMENT_TYPES, _POSITION_NAME_COLUMNS, "id", _POSITION_NAME_COLUMNS)},
elements AS {_clean_rows_sql(extract_sql.ELEMENTS, "web_name first_name news", "id")},
player_history AS {_clean_rows_sql(extract_sql.PLAYER_HISTORY, "detail", "id", "element event total_points")},
league_entries AS {_clean_rows_sql(extract_sql.LEAGUE_ENTRIES, f"{_MEMBER_NAME_COLUMNS} league_name short_name joined_time", "id")},
manager_picks AS {_clean_rows_sql(extract_sql.MANAGER_PICKS, "", f"{_SQUAD_KEY} slot", "element")},
manager_history AS {_clean_rows_sql(extract_sql.MANAGER_HISTORY, "", _SQUAD_KEY, "id points total_points")},
league_transactions AS
    {_clean_rows_sql(extract_sql.LEAGUE_TRANSACTIONS, "kind result added", "id", f"{_SQUAD_KEY} element_in element_out kind")},
draft_choices AS {_clean_rows_sql(extract_sql.DRAFT_CHOICES, f"{_MEMBER_NAME_COLUMNS} choice_time", "id", "entry round pick overall_pick")}
{ANALYSIS_CONTROL_TOTALS}
"""
