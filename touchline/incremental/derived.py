"""An incrementally refreshed materialized view of a keyed table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from touchline.incremental.keyed_table import KeyedTable
from touchline.operators.joins import join_null_safe
from touchline.operators.sizing import Transform
from touchline.runtime import materialize, scratch_tables
from touchline.sources.filesystem import StoragePath

# Takes the full source and its changed rows, and returns the result rows to rewrite.
UpdateFn = Callable[[DataFrame, DataFrame], DataFrame]


def filter_affected_rows(
    df: DataFrame, changes: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the rows that match a changed row on the ``scope`` columns.

    A min/max filter on each column is pushed down to the scan to skip files and row groups outside the changed range.
    """
    changed_scopes = materialize(changes.select(*scope).distinct())
    for name, (low, high) in zip(
        scope,
        changed_scopes.agg(
            *[array(F.min(name), F.max(name)) for name in scope]
        ).first(),
    ):
        df = df.where(col(name).between(low, high) | col(name).isNull())
    return join_null_safe(df, changed_scopes, scope, "left_semi")


class DerivedTable:
    """Materializes ``compute(source)`` in ``folder``, where each ``scope`` group depends only on its own source rows.

    Version numbers match the source versions they were computed from, so after any interruption only
    the stale groups are recomputed. If a group can be very large and its rows are never deleted, pass
    ``key`` to replace rows individually. Pass a custom ``update`` function if a change affects fewer
    or more rows than its group.
    """

    def __init__(
        self,
        source: KeyedTable,
        folder: StoragePath,
        scope: Sequence[str],
        compute: Transform,
        key: Sequence[str] | None = None,
        update: UpdateFn | None = None,
    ):
        self.source, self.compute = source, compute
        self.update = update or (
            lambda df, changes: compute(filter_affected_rows(df, changes, scope))
        )
        self.table = KeyedTable(folder, key or scope)

    def catch_up(self) -> DataFrame:
        """Refresh the table to the latest committed source version and return it."""
        processed_version = self.table.last_number()
        source_version = self.source.last_number()
        if processed_version < source_version:
            source_df = self.source.read()
            changes = (
                self.source.patched_since(processed_version)
                if self.table.exists()
                else None
            )
            with scratch_tables():
                if changes is None:
                    self.table.write_full(self.compute(source_df), source_version)
                else:
                    self.table.write_patch(
                        self.update(source_df, changes), source_version
                    )
        return (
            self.table.read()
            if self.table.exists()
            else self.compute(self.source.read())
        )
