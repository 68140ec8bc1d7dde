"""Helpers for writing small input datasets for tests."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import TABLE_SCHEMAS, as_struct

SEASON_START = datetime(2025, 8, 1)


def as_arrow(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(as_struct(TABLE_SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_file_rows(*files: tuple, league_id: int = 1) -> list[dict]:
    """Build file table rows from ``(path, body)`` pairs, fetched one hour apart. String bodies are stored as is."""
    return [
        {
            "file_id": file_id,
            "league_id": league_id,
            "path": path,
            "fetched_at": SEASON_START + timedelta(hours=file_id),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        for file_id, (path, body) in enumerate(files, 1)
    ]
