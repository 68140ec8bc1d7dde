"""Write job output as Parquet tables, with CSV and JSON exports in the same folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from touchline.functions.text import column
from touchline.runtime import new_work_folder
from touchline.sources.csv_files import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    flatten_for_csv,
    with_byte_order_mark,
)
from touchline.sources.filesystem import StoragePath


def _contains_only_table_files(folder: StoragePath) -> bool:
    if (folder / "_SUCCESS").exists():
        return True
    return all(
        name.startswith(("_", ".", "part-")) or "=" in name
        for name in folder.children()
    )


class Output:
    """Writes each table to its own subfolder and returns the written data.

    Writing to an existing name overwrites only that table. If ``folder`` is omitted, a new folder
    inside the session's shared folder is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, export_csv: bool = False
    ):
        self.spark = spark
        self.folder = (
            StoragePath(spark, str(folder))
            if folder
            else new_work_folder(spark, "output")
        )
        self.export_csv = export_csv

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table, plus a CSV copy under ``csv/`` if ``export_csv`` is enabled."""
        written_df = self.parquet(name, df, partition_by)
        if self.export_csv:
            self.csv(f"csv/{name.removesuffix('.parquet')}", written_df, partition_by)
        return written_df

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        self._writer(name, df, partition_by).format("parquet").save(compression=codec)
        written_df = self.spark.read.schema(df.schema).parquet(str(self.folder / name))
        return (
            written_df.select(*map(column, df.columns)) if partition_by else written_df
        )

    def csv(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        skip_empty: bool = False,
    ) -> DataFrame:
        """Write UTF-8 CSV with a BOM and a header in each file for spreadsheet compatibility.

        Nested values are serialized as JSON, and the ``key`` column, if given, comes first. With
        ``skip_empty``, an empty table creates no folder but still overwrites an existing export.
        """
        if key is not None:
            df = df.select(
                column(key),
                *[column(col_name) for col_name in df.columns if col_name != key],
            )
        flat_df = flatten_for_csv(df)
        if skip_empty and not (self.folder / name).exists() and flat_df.isEmpty():
            return flat_df
        bom_df = with_byte_order_mark(flat_df, partition_by)
        self._writer(name, bom_df, partition_by).options(**WRITE_OPTIONS).format(
            "csv"
        ).save()
        written_df = (
            self.spark.read.schema(flat_df.schema)
            .options(**READ_OPTIONS)
            .csv(str(self.folder / name))
        )
        return (
            written_df.select(*map(column, flat_df.columns))
            if partition_by
            else written_df
        )

    def json_lines(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str = "none",
    ) -> StoragePath:
        """Write UTF-8 JSON Lines and return the output path."""
        self._writer(name, df, partition_by).format("json").save(
            compression=compression
        )
        return self.folder / name

    def _writer(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrameWriter:
        if any(segment in ("", ".", "..") for segment in name.split("/")):
            raise ValueError(
                f"{name!r} does not name a subfolder of the output folder."
            )
        folder = self.folder / name
        if not _contains_only_table_files(folder):
            raise FileExistsError(
                f"{folder} holds files that are not an earlier table; not replacing it."
            )
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        return writer.options(path=str(folder), partitionOverwriteMode="static")
