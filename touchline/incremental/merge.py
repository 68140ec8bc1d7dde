"""Merge newly extracted rows into persisted tables, writing only the delta."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from touchline.incremental.keyed_table import KeyedTable
from touchline.operators.changes import UNCHANGED, detect_changed_rows
from touchline.operators.dedupe import first_per_group
from touchline.operators.joins import join_null_safe, overwrite_by_key
from touchline.operators.sizing import Transform
from touchline.runtime import materialize
from touchline.sources.documents import newest_first

ADDED = "added"
REPLACED = "replaced"
KEPT = "kept"


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last record from the most recent file."""
    return first_per_group(df, key, [*newest_first(), desc("item_number")])


def upsert(
    table: KeyedTable, updates: DataFrame, compare_cols: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Insert new keys and update changed rows. No rows are deleted.

    ``updates`` must have one row per key; see ``detect_changed_rows`` for the format of ``compare_cols``.
    Returns the full merged table with a ``change`` column.
    """
    existing = table.read()
    patch = table.write_patch(
        detect_changed_rows(
            existing, updates.select(*existing.columns), table.key, compare_cols
        )
    )
    return overwrite_by_key(
        existing.withColumn("change", lit(UNCHANGED)), patch, table.key
    )


def replace_groups(
    table: KeyedTable, updates: DataFrame, summarize: Transform = lambda df: df
) -> DataFrame:
    """Overwrite all existing rows for each key in ``updates``.

    Returns the full merged table with ``change`` set to ``added``, ``replaced`` or ``kept``. If ``summarize``
    aggregates to one row per key, only the aggregated rows are sorted, joined and returned.
    """
    existing = table.read()
    patch = table.write_patch(updates.select(*existing.columns))
    existing_keys = (
        existing.select(*table.key).distinct().withColumn("change", lit(REPLACED))
    )
    changes = materialize(
        join_null_safe(summarize(patch), existing_keys, table.key, "left").fillna(
            {"change": ADDED}
        )
    )
    return overwrite_by_key(
        summarize(existing).withColumn("change", lit(KEPT)), changes, table.key
    )
