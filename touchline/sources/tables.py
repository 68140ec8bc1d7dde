"""Read input tables, each stored as a Parquet file or folder named ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from touchline.functions.text import column, deduplicate_column_names
from touchline.sources.filesystem import StoragePath
from touchline.sources.schemas import (
    ANNOTATION_COLUMNS,
    DEDUPLICATED_TABLES,
    JSON,
    PROVENANCE_COLUMNS,
    TABLE_SCHEMAS,
    as_struct,
)


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, name: str, columns) -> None:
    """Raise :class:`MissingColumnsError` if any ``columns`` are missing, listing them with the table name."""
    missing = [col_name for col_name in columns if col_name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Table {name} lacks the needed column(s) {', '.join(missing)}."
        )


def _table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name))


class Tables:
    """Lazily reads the tables in a folder using their declared schemas.

    With ``inspect``, the schema is read from the files first: missing columns raise an error instead
    of being filled with nulls, extra columns pass through (variants as JSON strings), and items
    repeated in a source document are deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str, inspect: bool = False):
        self.spark = spark
        self.folder = StoragePath(spark, str(folder))
        self.inspect = inspect

    def path(self, name: str) -> StoragePath:
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        path = str(self.path(name))
        if not self.inspect:
            return self.spark.read.schema(as_struct(schema)).parquet(path)
        df = self.spark.read.parquet(path)
        require_columns(df, name, schema)
        extra_fields = [f for f in df.schema if f.name not in schema]
        extra_names = deduplicate_column_names(
            [f.name for f in extra_fields], taken=[*schema, *ANNOTATION_COLUMNS]
        )
        extra_cols = [
            to_json(column(f.name)) if f.dataType == JSON else column(f.name)
            for f in extra_fields
        ]
        typed_cols = [
            col(col_name).cast(data_type) for col_name, data_type in schema.items()
        ]
        df = df.select(*typed_cols, *extra_cols).toDF(*schema, *extra_names)
        if name in DEDUPLICATED_TABLES and set(PROVENANCE_COLUMNS) <= set(df.columns):
            return df.drop(*PROVENANCE_COLUMNS).distinct()
        return df

    teams = _table_property("teams")
    element_types = _table_property("element_types")
    elements = _table_property("elements")
    player_history = _table_property("player_history")
    league_entries = _table_property("league_entries")
    manager_picks = _table_property("manager_picks")
    manager_history = _table_property("manager_history")
    league_transactions = _table_property("league_transactions")
    draft_choices = _table_property("draft_choices")
    fixture_list = _table_property("fixture_list")
    game_files = _table_property("game_files")
    league_files = _table_property("league_files")
    csv_extracts = _table_property("csv_extracts")
