"""CSV reading and writing.

Spark's built-in reader applies a single header to all files in a scan. Export columns vary between
leagues and seasons, so this module splits files into records and parses each record using the
header of its source file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    col,
    count,
    get,
    greatest,
    initcap,
    lit,
    posexplode,
    size,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from touchline.functions import csv_text
from touchline.functions.text import column
from touchline.operators.sizing import repartition_if_small
from touchline.sources.filesystem import StoragePath
from touchline.sources.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, Columns

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, and the reader drops NUL characters from the data.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": True, "charToEscapeQuoteEscaping": '"'}

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = (BIGINT, DOUBLE, BOOLEAN)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Serialize nested columns to JSON strings, since CSV does not support nested types."""
    nested_types = (ArrayType, MapType, StructType, VariantType)
    json_columns = {
        f.name: to_json(column(f.name))
        for f in df.schema
        if isinstance(f.dataType, nested_types)
    }
    return df.withColumns(json_columns) if json_columns else df


def with_byte_order_mark(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Prefix the first non-partition column name with a BOM so that every output file starts with one.

    Booleans are formatted as True and False, as expected by :func:`parse_records`.
    """
    first_column = next(name for name in df.columns if name not in partition_by)
    if set(first_column) & set(',"\r\n'):
        raise ValueError(
            f"The first column of a CSV export must not need quoting: {first_column!r}."
        )
    formatted_booleans = {
        f.name: initcap(column(f.name).cast(TEXT))
        for f in df.schema
        if f.dataType == BOOLEAN
    }
    if formatted_booleans:
        df = df.withColumns(formatted_booleans)
    return df.withColumnRenamed(first_column, csv_text.BYTE_ORDER_MARK + first_column)


def split_into_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per CSV record, keeping the file's other columns.

    Adds ``record_number``, the raw ``record``, its ``fields`` and the file's ``header``.
    """
    file_cols = [name for name in files.columns if name != "body"]
    lines = repartition_if_small(files, file_cols).select(
        *file_cols, csv_text.records(col("body")).alias("lines")
    )
    with_header = lines.withColumn("header", csv_text.fields(get("lines", 0)))
    data_lines = F.slice("lines", 2, greatest(size("lines"), lit(1)))
    records = with_header.select(
        *file_cols, "header", posexplode(data_lines).alias("record_number", "record")
    )
    return records.withColumns(
        {
            "record_number": col("record_number") + 1,
            "fields": csv_text.fields(col("record")),
        }
    )


def _matches_header_length() -> Column:
    return size("fields") == size("header")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records whose field count does not match their header, with their file metadata."""
    field_counts = {"expected_fields": size("header"), "found_fields": size("fields")}
    return (
        records.where(~_matches_header_length())
        .withColumns(field_counts)
        .drop("header", "fields")
    )


def _type_match_counts(text: Column) -> Column:
    """Return an array of the non-null count followed by the count of values that parse as each candidate type."""
    return array(
        count(text),
        *[
            count(csv_text.parse_strict(text, data_type))
            for data_type in _INFERRED_TYPES
        ],
    )


def _narrowest_type(fit_counts: list[int]) -> DataType:
    non_null, *match_counts = fit_counts
    return (
        _INFERRED_TYPES[match_counts.index(non_null)]
        if non_null and non_null in match_counts
        else TEXT
    )


def infer_columns(records: DataFrame) -> Columns:
    """Infer the narrowest type that can represent all values of each named column."""
    cells = records.where(_matches_header_length()).select(
        posexplode(arrays_zip("header", "fields"))
    )
    profile = (
        cells.where(col("col.header").isNotNull())
        .groupBy(col("col.header").alias("name"))
        .agg(
            F.min("pos").alias("place"),
            _type_match_counts(col("col.fields")).alias("fits"),
        )
        .orderBy("place", "name")
    )
    return {row.name: _narrowest_type(row.fits) for row in profile.toLocalIterator()}


def read_export(
    folder: StoragePath, declared_types: Columns, left_out: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV export whose files share one header, inferring types for columns not in ``declared_types``."""
    raw_df = (
        folder.spark.read.options(**READ_OPTIONS)
        .csv(str(folder), enforceSchema=False)
        .drop(*left_out)
    )
    extra_cols = [name for name in raw_df.columns if name not in declared_types]
    match_counts = (
        raw_df.agg(*[_type_match_counts(column(name)) for name in extra_cols]).first()
        if extra_cols
        else []
    )
    types = {
        **declared_types,
        **dict(zip(extra_cols, map(_narrowest_type, match_counts))),
    }
    return raw_df.select(
        *[
            csv_text.parse_strict(column(name), types[name]).alias(name)
            for name in raw_df.columns
        ]
    )


def parse_records(
    records: DataFrame, columns: Columns | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid records into ``columns`` (inferred if omitted), preceded by the file columns in ``keep``.

    Empty fields, missing columns and values that cannot be parsed as their type become null.
    """
    if columns is None:
        columns = {
            name: data_type
            for name, data_type in infer_columns(records).items()
            if name not in keep
        }

    def get_field(name: str) -> Column:
        return get("fields", (array_position("header", name) - 1).cast("int"))

    typed_cols = [
        csv_text.parse_strict(get_field(name), data_type).alias(name)
        for name, data_type in columns.items()
    ]
    return records.where(_matches_header_length()).select(*keep, *typed_cols)
