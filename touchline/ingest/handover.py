"""Import raw tables from CSV exports, which have no guarantees on types, nulls or key uniqueness."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from touchline.functions.text import column
from touchline.operators.dedupe import first_per_group
from touchline.operators.joins import join_null_safe, join_summary
from touchline.operators.reshape import union_by_name
from touchline.rules import SQUAD_KEY
from touchline.runtime import materialize
from touchline.sources.csv_files import read_export
from touchline.sources.filesystem import StoragePath
from touchline.sources.schemas import TABLE_SCHEMAS, TIME
from touchline.sources.tables import require_columns


class TableConstraints(NamedTuple):
    """Constraints the analysis relies on: ``key`` is unique, and the ``key`` and ``filled`` columns are non-null."""

    key: tuple[str, ...] = ("id",)
    filled: tuple[str, ...] = ()


TABLE_CONSTRAINTS = {
    "teams": TableConstraints(filled=("name", "short_name")),
    "element_types": TableConstraints(filled=("singular_name", "singular_name_short")),
    "elements": TableConstraints(),
    "player_history": TableConstraints(filled=("element", "event", "total_points")),
    "league_entries": TableConstraints(filled=("league_id",)),
    "manager_picks": TableConstraints((*SQUAD_KEY, "slot"), ("element",)),
    "manager_history": TableConstraints(
        tuple(SQUAD_KEY), ("id", "points", "total_points")
    ),
    "league_transactions": TableConstraints(
        filled=(*SQUAD_KEY, "element_in", "element_out", "kind")
    ),
    "draft_choices": TableConstraints(
        filled=("league_id", "entry", "round", "pick", "overall_pick")
    ),
}
# Deduplication compares the schema columns, minus the ignored columns, plus any extra columns that are present.
_DEDUP_IGNORED_COLUMNS = ("fetched_at", "rank", "rank_sort")
_DEDUP_EXTRA_COLUMNS = ("league_name", "joined_time")


def exported_table(folder: StoragePath, name: str) -> DataFrame:
    """Read a raw table's CSV export with its schema types. All schema columns except ``fetched_at`` are required."""
    table = read_export(
        folder / name, TABLE_SCHEMAS[name], left_out=("file_id", "item_number")
    )
    require_columns(
        table,
        name,
        [col_name for col_name in TABLE_SCHEMAS[name] if col_name != "fetched_at"],
    )
    if "fetched_at" not in TABLE_SCHEMAS[name]:
        return table.drop("fetched_at")
    return (
        table
        if "fetched_at" in table.columns
        else table.withColumn("fetched_at", lit(None).cast(TIME))
    )


def split_by_validity(table: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate a table and split it into rows that meet its constraints and invalid rows with a ``_reason``.

    Only rows with a repeated key can be duplicates or conflicts, so only those are sorted and compared.
    """
    key, non_null_cols = TABLE_CONSTRAINTS[name]
    dedup_cols = [
        c
        for c in table.columns
        if c in (*TABLE_SCHEMAS[name], *_DEDUP_EXTRA_COLUMNS)
        and c not in _DEDUP_IGNORED_COLUMNS
    ]
    null_reason = coalesce(
        *[when(col(c).isNull(), f"null_{c}") for c in (*key, *non_null_cols)]
    )
    checked = materialize(table.withColumn("_reason", null_reason))
    duplicate_keys = materialize(
        checked.groupBy(*key).count().where("count > 1").select(*key)
    )
    order = xxhash64(*map(column, table.columns))
    validated = (
        checked
        if duplicate_keys.isEmpty()
        else _resolve_duplicate_keys(checked, duplicate_keys, dedup_cols, order)
    )
    return validated.where(col("_reason").isNull()).drop("_reason"), validated.where(
        col("_reason").isNotNull()
    )


def _resolve_duplicate_keys(
    checked: DataFrame, duplicate_keys: DataFrame, dedup_cols: list[str], order: Column
) -> DataFrame:
    """Deduplicate rows matching ``duplicate_keys``, keeping the first by ``order``, and flag conflicts in ``_reason``."""
    key = duplicate_keys.columns
    unique_rows, candidates = (
        join_null_safe(checked, duplicate_keys, key, how)
        for how in ("left_anti", "left_semi")
    )
    deduped = materialize(first_per_group(candidates, dedup_cols, [order]))
    complete = deduped.where(col("_reason").isNull()).drop("_reason")
    conflicts = (
        complete.groupBy(*key)
        .count()
        .where("count > 1")
        .select(*key, lit("shared_key").alias("_reason"))
    )
    return union_by_name(
        [
            unique_rows,
            join_summary(complete, conflicts, key, "left"),
            deduped.where(col("_reason").isNotNull()),
        ]
    )
