"""A materialized manager summary that refreshes incrementally without reprocessing the full season's picks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.analytics import managers
from touchline.analytics.managers import SummaryInputs
from touchline.incremental.keyed_table import KeyedTable
from touchline.incremental.merge import upsert
from touchline.operators.changes import UPDATED
from touchline.operators.joins import join_summary
from touchline.operators.reshape import union_by_name
from touchline.rules import LEAGUE_KEY, SQUAD_KEY
from touchline.runtime import materialize
from touchline.sources.filesystem import StoragePath

_COLUMNS_BY_CHANGE_TYPE = {
    UPDATED: managers.METRICS,
    "reranked": [*managers.GAMEWEEK_RANKS.values(), *managers.SEASON_RANKS.values()],
}


def _is_fetched_as_of(timestamp: str) -> Column:
    return col("fetched_at") <= lit(timestamp).cast("timestamp_ntz")


class MaterializedSummary:
    """The manager summary stored in ``folder``, along with its unranked metrics and watermark.

    Metrics are recomputed only for squads with new rows, in any gameweek, and only their leagues are
    re-ranked. The watermark is advanced last, so an interrupted refresh is safe to retry.
    Corrections to matches or member lists have no ingestion timestamp and require a rebuild in a new folder.
    """

    def __init__(self, folder: StoragePath):
        self.summary = KeyedTable(folder / "manager_summary", SQUAD_KEY)
        self.metrics = KeyedTable(folder / "manager_metrics", SQUAD_KEY)
        self.complete_until = self.summary.folder / "_COMPLETE_UNTIL"

    def exists(self) -> bool:
        return self.complete_until.exists() and bool(self.complete_until.read_text())

    def begin(self, inputs: SummaryInputs, watermark: datetime) -> None:
        """Write the initial summary from rows fetched at or before ``watermark``."""
        initial_inputs = inputs.narrowed(
            lambda df: df.where(_is_fetched_as_of(watermark.isoformat()))
        )
        self.summary.write_full(
            managers.rank_gameweeks(
                self.metrics.write_full(managers.measure_gameweeks(initial_inputs))
            )
        )
        self.complete_until.write_text(watermark.isoformat())

    def refresh(self, inputs: SummaryInputs, watermark: datetime) -> DataFrame:
        """Merge all rows fetched after the stored watermark and return the full summary with a ``change`` column.

        ``watermark`` is saved as the starting point for the next refresh.
        """
        is_new = ~_is_fetched_as_of(self.complete_until.read_text())
        new_inputs = inputs.narrowed(lambda df: df.where(is_new).select(*SQUAD_KEY))
        changed_keys = materialize(
            union_by_name(
                [new_inputs.history, new_inputs.picks, new_inputs.transactions]
            ).distinct()
        )
        affected_inputs = inputs.narrowed(
            lambda df: df.join(changed_keys, SQUAD_KEY, "left_semi")
        )
        self.metrics.write_patch(managers.measure_gameweeks(affected_inputs))
        league_metrics = join_summary(
            self.metrics.read(),
            changed_keys.select(*LEAGUE_KEY).distinct(),
            LEAGUE_KEY,
            "left_semi",
        )
        merged = upsert(
            self.summary,
            managers.rank_gameweeks(league_metrics, sized_by=inputs.history),
            _COLUMNS_BY_CHANGE_TYPE,
        )
        self.complete_until.write_text(watermark.isoformat())
        return merged
