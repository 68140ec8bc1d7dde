"""Unpack JSON documents using schema inference: every top-level key becomes a table."""

import re
from collections.abc import Sequence
from functools import partial
from itertools import islice
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    schema_of_variant_agg,
    sort_array,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from touchline.functions.text import decode, deduplicate_column_names, file_name
from touchline.runtime import materialize, run_concurrently
from touchline.sources.output import Output
from touchline.sources.schemas import JSON

TABLES_AT_ONCE = 100

# Rewrites a variant schema as a table schema. Quoted field names are matched so that they are skipped.
_VARIANT_ONLY_TYPES = re.compile(r"`[^`]*`|OBJECT<>|OBJECT<|\bVOID\b(?!:)")
_TABLE_TYPES = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}


def explode_table_records(
    documents: DataFrame,
    keys: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    prefix: bool = True,
) -> DataFrame:
    """Explode the given top-level keys (default: all) into one row per ``record``, with its ``table_name``.

    An array yields one record per item, an object yields one record, and other values yield none. Table
    names come from ``names`` if given, otherwise ``<file>_<key>``, or ``<key>`` if ``prefix`` is false.
    """
    if names is not None and (keys is None or len(keys) != len(names)):
        raise ValueError("Give exactly one output name for each key.")
    key, value = col("key"), col("value")
    if names is not None:
        table_name = decode(key, dict(zip(keys, names)))
    elif prefix:
        table_name = concat_ws(
            "_", regexp_replace(file_name(), r"(_[0-9]+)*\.json\z", ""), key
        )
    else:
        table_name = key
    members = try_variant_get(try_parse_json("body"), "$", "map<string, variant>")
    entries = documents.select("league_id", "path", explode(members))
    if keys is not None:
        entries = entries.where(key.isin(list(keys)))
    records = when(_is_object(value), array(value)).otherwise(
        value.try_cast("array<variant>")
    )
    return entries.select(
        table_name.alias("table_name"),
        "league_id",
        "path",
        explode(records).alias("record"),
    )


def write_unpacked(records: DataFrame, output: Output) -> DataFrame:
    """Write each non-empty table with a schema inferred from all its records; return row counts and field names.

    Nested values stay nested. Non-object records go into a ``_value`` column, and
    ``_league_id`` and ``_path`` identify each row's source.
    """
    # Partition by table so that each write scans only its own records.
    records = materialize(
        records.withColumn("shelf", xxhash64("table_name")), partition_by=["shelf"]
    )
    record = col("record")
    objects = when(_is_object(record), record)
    others = when(~_is_object(record), record)
    schemas = records.groupBy("table_name").agg(
        schema_of_variant_agg(objects), schema_of_variant_agg(others)
    )
    schema_rows = schemas.toLocalIterator()
    while batch := list(islice(schema_rows, TABLES_AT_ONCE)):
        run_concurrently(
            output.spark,
            [
                partial(_write_table, records, output, *schema_row)
                for schema_row in batch
            ],
        )
    fields = records.select(
        "table_name",
        posexplode_outer(map_keys(record.try_cast("map<string, variant>"))),
    )
    return fields.groupBy("table_name").agg(
        count_if(col("pos").isNull() | (col("pos") == 0)).alias("row_count"),
        array_join(sort_array(collect_set("col")), ",").alias("column_names"),
    )


def _is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def _to_storable_type(data_type: DataType) -> DataType:
    """Replace structs whose field names differ only in case with JSON, since Spark treats the names as ambiguous."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    return (
        _to_storable_struct(data_type)
        if len(set(map(str.lower, data_type.names))) == len(data_type)
        else JSON
    )


def _to_storable_struct(struct_type: StructType) -> StructType:
    return StructType(
        [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in struct_type
        ]
    )


def _resolve_table_type(rows: DataFrame, shape: str) -> DataType:
    ddl = _VARIANT_ONLY_TYPES.sub(
        lambda match: _TABLE_TYPES.get(match[0], match[0]), shape
    )
    return rows.select(col("record").try_cast(ddl)).schema[0].dataType


def _write_table(
    records: DataFrame, output: Output, name: str, objects: str, others: str
) -> None:
    rows = records.where(
        (col("shelf") == xxhash64(lit(name))) & (col("table_name") == name)
    )
    record = col("record")
    columns = {"_league_id": col("league_id"), "_path": col("path")}
    fields = []
    if others != "VOID":
        columns["_value"] = record.try_cast(
            _to_storable_type(_resolve_table_type(rows, others))
        )
    if objects in ("VOID", "OBJECT<>"):
        table = rows.select(*columns.values())
    else:
        typed = rows.withColumn(
            "fields",
            record.try_cast(_to_storable_struct(_resolve_table_type(rows, objects))),
        )
        table = typed.select(*columns.values(), "fields.*")
        fields = typed.schema["fields"].dataType.names
    # Table names come from the data, so percent-encode them to give each table its own non-hidden folder.
    folder = re.sub(
        r"\A[._]", lambda match: f"%{ord(match[0]):X}", quote(name, safe="")
    )
    output.table(
        f"{folder}.parquet",
        table.toDF(
            *columns, *deduplicate_column_names(fields, taken=[*columns, "_value"])
        ),
    )
