"""Resumable pipeline that runs the extraction, analysis and chart stages on landed documents."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.analytics.charts import CANCELLED_GAMEWEEKS
from touchline.ingest import extracts
from touchline.plans.charts import chart_tables_run
from touchline.plans.extract import extract_all
from touchline.plans.layout import TABLE_LAYOUTS
from touchline.plans.wrangle import wrangle_csv, wrangle_run
from touchline.sources import documents
from touchline.sources.filesystem import StoragePath
from touchline.sources.landing import read_landed_files, landing_signature
from touchline.sources.output import Output

log = logging.getLogger(__name__)

STAGES = ("extracts", "processed", "charts")


@dataclass(frozen=True)
class SeasonSettings:
    """Settings for a pipeline run. Defaults to all leagues, all gameweeks and only the declared fields."""

    leagues: Sequence[int] | None = None
    first_gameweek: int | None = None
    last_gameweek: int | None = None
    excluded_gameweeks: Sequence[int] | None = CANCELLED_GAMEWEEKS
    export_csv: bool = True
    all_fields: bool = False

    def select(self, files: DataFrame) -> DataFrame:
        """Filter landed files by the configured leagues and, for picks documents, the gameweek range."""
        selected = documents.add_path_metadata(files)
        is_not_picks = ~documents.is_document_kind(documents.MANAGER_PICKS).eqNullSafe(
            True
        )
        if self.leagues is not None:
            selected = selected.where(
                col("league_id").isNull() | col("league_id").isin(list(self.leagues))
            )
        return selected.where(is_not_picks | self._is_in_range()).select(*files.columns)

    def raw_tables(self) -> list[extracts.Extract]:
        """Return the raw table extracts.

        Scores and transactions use the same gameweek range as picks; otherwise gameweeks without picks
        would report 0 bench points.
        """
        gameweek_extracts = (extracts.MANAGER_HISTORY, extracts.TRANSACTIONS)
        return [
            (
                extract.where(self._is_in_range())
                if extract in gameweek_extracts
                else extract
            )
            for extract in extracts.ALL_EXTRACTS
        ]

    def _is_in_range(self) -> Column:
        meets_lower_bound = (
            lit(True)
            if self.first_gameweek is None
            else col("event") >= self.first_gameweek
        )
        return meets_lower_bound & (
            lit(True)
            if self.last_gameweek is None
            else col("event") <= self.last_gameweek
        )


class SeasonRun:
    """A pipeline run that reads the documents in ``source`` and writes one directory per stage in ``target``.

    Each stage reads only the previous stage's output. A stage is complete once its marker file holds the
    fingerprint of this run's settings and input. Markers are cleared before a stage writes, so
    partial or stale output is never treated as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        settings: SeasonSettings = SeasonSettings(),
    ):
        self.spark = spark
        self.source = str(source)
        self.settings = settings
        self.folder = StoragePath(spark, str(target))
        self.fingerprint = json.dumps(
            [self.source, landing_signature(spark, source), asdict(settings)]
        )

    def is_finished(self, stage: str) -> bool:
        marker = self._marker(stage)
        return marker.exists() and marker.read_text() == self.fingerprint

    def run(self, through: str = STAGES[-1]) -> list[str]:
        """Run the unfinished stages up to and including ``through``, and return their names."""
        stage_runners = dict(zip(STAGES, (self._extract, self._analyse, self._chart)))
        executed_stages = []
        for index, stage in enumerate(STAGES[: STAGES.index(through) + 1]):
            if self.is_finished(stage):
                log.info("Stage %s is already finished.", stage)
                continue
            for stale_stage in reversed(STAGES[index:]):
                self._marker(stale_stage).write_text("")
            log.info("Writing stage %s to %s.", stage, self.folder / stage)
            stage_runners[stage]()
            self._marker(stage).write_text(self.fingerprint)
            executed_stages.append(stage)
        return executed_stages

    def summary(self) -> DataFrame:
        """Read the manager summary written by the ``processed`` stage."""
        if not self.is_finished("processed"):
            raise FileNotFoundError(f"The analysis in {self.folder} is not finished.")
        return self.spark.read.parquet(
            str(self.folder / "processed" / TABLE_LAYOUTS["manager_summary"].folder)
        )

    def _marker(self, stage: str) -> StoragePath:
        return self.folder / "_finished" / stage

    def _stage(self, stage: str) -> str:
        return str(self.folder / stage)

    def _extract(self) -> None:
        files = self.settings.select(read_landed_files(self.spark, self.source))
        writer = Output(self.spark, self._stage("extracts"), self.settings.export_csv)
        extract_all(
            files,
            writer,
            self.settings.raw_tables(),
            all_fields=self.settings.all_fields,
        )

    def _analyse(self) -> None:
        wrangle_run(
            self.spark,
            self._stage("extracts"),
            self._stage("processed"),
            self.settings.export_csv,
        )

    def _chart(self) -> None:
        paths = self._stage("processed"), self._stage("charts")
        chart_tables_run(
            self.spark,
            *paths,
            self.settings.excluded_gameweeks,
            self.settings.export_csv,
        )


def season_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    leagues: Sequence[int] | None = None,
    first_gameweek: int | None = None,
    last_gameweek: int | None = None,
    excluded_gameweeks: Sequence[int] | None = CANCELLED_GAMEWEEKS,
    export_csv: bool = True,
    all_fields: bool = False,
) -> DataFrame:
    """Run or resume the extraction, analysis and chart stages; return the written manager summary.

    With ``all_fields``, the tables also include document fields that are not in the declared schema.
    """
    settings = SeasonSettings(
        leagues,
        first_gameweek,
        last_gameweek,
        excluded_gameweeks,
        export_csv,
        all_fields,
    )
    season_run = SeasonRun(spark, source, str(Output(spark, target).folder), settings)
    season_run.run()
    return season_run.summary()


def csv_handover_run(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, and build all processed tables from those files alone; return control totals."""
    folder = Output(spark, target).folder
    extract_all(
        read_landed_files(spark, source),
        Output(spark, str(folder / "extracts"), export_csv=True),
        all_fields=True,
    )
    return wrangle_csv(spark, str(folder / "extracts/csv"), str(folder / "processed"))
