"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than scale."""

MEMBERS = """(
    SELECT league_id, entry_id AS entry, first(short_name ORDER BY id) AS manager
    FROM league_entries WHERE entry_id IS NOT NULL GROUP BY ALL
)"""
SCORES = "(SELECT DISTINCT league_id, entry, event, points, total_points FROM manager_history)"
PICKS = "(SELECT DISTINCT league_id, entry, event, slot, element FROM manager_picks)"
TRANSACTIONS = """(
    SELECT DISTINCT id, league_id, entry, event, element_in, element_out, kind, result, priority, added
    FROM league_transactions
)"""
WEEKLY_POINTS = "(SELECT element, event, sum(total_points)::BIGINT AS points FROM player_history GROUP BY ALL)"
PLAYERS = """(
    SELECT e.*, t.short_name AS team_short_name, t.name AS team_name, p.singular_name_short AS position
    FROM elements e
    LEFT JOIN teams t ON t.id = e.team
    LEFT JOIN element_types p ON p.id = e.element_type
)"""
BENCHES = f"""(
    SELECT league_id, entry, event, sum(points)::BIGINT AS points_on_bench
    FROM {PICKS} JOIN {WEEKLY_POINTS} USING (element, event) WHERE slot > 11 GROUP BY ALL
)"""
TRANSFER_COUNTS = f"""(
    SELECT league_id, entry, event, count(result) AS attempted_transfers,
        count(*) FILTER (result = 'a') AS successful_transfers
    FROM {TRANSACTIONS} GROUP BY ALL
)"""
FILES = """(
    SELECT *, string_split(path, '/')[-1] AS file_name,
        TRY_CAST(regexp_extract_all(file_name, '[0-9]+')[1] AS BIGINT) AS first_number,
        TRY_CAST(regexp_extract_all(file_name, '[0-9]+')[2] AS INT) AS second_number,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM (FROM league_files UNION ALL BY NAME FROM game_files)
)"""


def total(expression: str) -> str:
    """Return a BIGINT sum expression that defaults to 0 when there are no values."""
    return f"coalesce(sum({expression}), 0)::BIGINT"


def mean_rank(value: str, partition_by: str = "") -> str:
    """Return a descending rank expression in which ties get their average rank and nulls are unranked."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by + ', ' if partition_by else ''}{value})"
    min_rank = f"rank() OVER ({partition_clause} ORDER BY {value} DESC NULLS LAST)"
    return f"CASE WHEN {value} IS NOT NULL THEN {min_rank} + ({tie_count} - 1) / 2 END"


def matches_file_name(name: str) -> str:
    """Return a predicate matching ``file_name`` against ``name``, where N is a placeholder for digits."""
    pattern = name.replace(".", "[.]").replace("N", "[0-9]+")
    return f"regexp_full_match(file_name, '{pattern}')"


def valid_files(name: str, key: str | None) -> str:
    key_filter = f"AND list_contains(json_keys(doc), '{key}')" if key else ""
    return f"(FROM {FILES} WHERE {matches_file_name(name)} AND json_type(doc) = 'OBJECT' {key_filter})"


def latest_valid_files(name: str, key: str | None, per: str = "league_id, path") -> str:
    is_latest = f"row_number() OVER (PARTITION BY {per} ORDER BY fetched_at DESC, file_id DESC) = 1"
    return f"(FROM {valid_files(name, key)} QUALIFY {is_latest})"


def json_array_items(value: str, allow_object: bool = False) -> str:
    """Return an expression that converts a JSON array to a list.

    Other values yield an empty list, except that ``allow_object`` wraps an object in a single-item list.
    """
    object_branch = f"WHEN 'OBJECT' THEN [{value}]" if allow_object else ""
    return f"CASE json_type({value}) WHEN 'ARRAY' THEN json_extract({value}, '$[*]') {object_branch} ELSE [] END"


def items(files_sql: str, key: str, allow_object: bool = False) -> str:
    """Return a subquery that unnests the records under ``key`` into ``item`` and ``item_number`` columns."""
    records = json_array_items(f"json_extract(doc, '$.{key}')", allow_object)
    return f"""(
    SELECT * EXCLUDE (records), unnest(records) AS item, generate_subscripts(records, 1)::INT AS item_number
    FROM (SELECT * EXCLUDE (body, doc), doc ->> '$.league.name' AS league_name, {records} AS records FROM {files_sql})
)"""


def fields(schema: str) -> str:
    """Return a select list that extracts ``name [TYPE], ...`` from ``item``; the type defaults to BIGINT."""
    field_specs = [[*field.split(), "BIGINT"] for field in schema.split(",")]
    return ", ".join(
        f"""TRY_CAST(item ->> '{name}' AS {data_type}) AS "{name}\""""
        for name, data_type, *_ in field_specs
    )


def control_totals(**outputs: tuple[str, str]) -> str:
    """Return a query for row counts and control totals per league.

    Each keyword argument maps an output name to its query and the expression to sum.
    """
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS output_name, league_id, count(*) AS row_count, {total(control_expr)} AS control_total
        FROM ({query}) GROUP BY league_id"""
        for name, (query, control_expr) in outputs.items()
    )
