"""String helpers for column names, paths, codes and timestamps."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    substring_index,
    try_element_at,
    when,
)

_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Make column names unique by appending underscores. Names are compared case-insensitively, as in Spark."""
    seen = {"", *map(str.lower, taken)}
    unique_names = []
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def file_name(path: Column | str = "path") -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def decode(code: Column, mapping: Mapping) -> Column:
    """Look up a code in a literal mapping, returning null for unknown codes."""
    map_literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*map_literals), code)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` regardless of the session time zone. Other formats yield null."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
