"""Fetch documents in parallel from the game's web service or a mirror of it."""

import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing
from dataclasses import dataclass
from datetime import datetime, timezone
from http import client
from math import ceil
from queue import SimpleQueue
from typing import NamedTuple
from urllib.parse import unquote, urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.functions.text import file_name
from touchline.operators.dedupe import first_per_group
from touchline.operators.joins import join_null_safe
from touchline.runtime import materialize
from touchline.sources.documents import FILE_KEY, newest_first
from touchline.sources.filesystem import resolve_filesystem
from touchline.sources.schemas import BIGINT, INT, TEXT, TIME, as_struct

FOUND, NOT_FOUND = 200, 404
WEB_SCHEMES = ("http", "https")
MIRROR_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")

_RESULT_SCHEMA = as_struct(
    {
        "league_id": BIGINT,
        "path": TEXT,
        "fetched_at": TIME,
        "status": INT,
        "attempts": INT,
        "body": TEXT,
    }
)
_ROWS_PER_BATCH = 200
_MAX_REDIRECTS = 5
_MAX_CONNECTIONS_PER_TASK = 4


class Response(NamedTuple):
    """The result of a single request. ``status`` is ``None`` if no response was received."""

    status: int | None
    body: str | None

    @property
    def is_final(self) -> bool:
        """Whether the response is non-retryable: not a connection failure, timeout, rate limit or server error."""
        return (
            self.status is not None
            and self.status not in (408, 429)
            and self.status < 500
        )


class WebConnection:
    """HTTP client that sends one request at a time over persistent connections."""

    def __init__(self, timeout: float):
        self.timeout = timeout
        self.by_origin: dict[tuple[str, str], client.HTTPConnection] = {}

    def get(self, url: str, max_redirects: int = _MAX_REDIRECTS) -> Response:
        scheme, host, path, query, _ = urlsplit(url)
        try:
            if (scheme, host) not in self.by_origin:
                connection_cls = (
                    client.HTTPSConnection
                    if scheme == "https"
                    else client.HTTPConnection
                )
                self.by_origin[scheme, host] = connection_cls(
                    host, timeout=self.timeout
                )
            self.by_origin[scheme, host].request(
                "GET", f"{path}?{query}" if query else path
            )
            response = self.by_origin[scheme, host].getresponse()
            body = response.read().decode(errors="replace")
        except (OSError, client.HTTPException):
            self.close()
            return Response(None, None)
        if (
            response.status // 100 == 3
            and max_redirects
            and (location := response.getheader("Location"))
        ):
            return self.get(urljoin(url, location), max_redirects - 1)
        return Response(response.status, body if response.status // 100 == 2 else None)

    def close(self) -> None:
        while self.by_origin:
            self.by_origin.popitem()[1].close()


class MirrorConnection:
    """Client that reads each endpoint from the file of the same name in a directory on shared storage."""

    def __init__(self, base_url: str):
        self.base_url = base_url
        self.store, self.folder = resolve_filesystem(
            unquote(base_url) if base_url.startswith("file:") else base_url
        )

    def get(self, url: str) -> Response:
        try:
            with self.store.open_input_stream(
                self.folder + url.removeprefix(self.base_url), None
            ) as stream:
                return Response(FOUND, stream.read().decode(errors="replace"))
        except FileNotFoundError:
            return Response(NOT_FOUND, None)
        except OSError:
            return Response(None, None)

    def close(self) -> None:
        """No-op: no resources are held between reads."""


@dataclass(frozen=True)
class WebService:
    """URL, concurrency, rate limit and retry settings for the service or its mirror.

    At most ``connections`` requests are in flight, and each connection waits ``pause`` seconds
    between documents. Failed requests are retried with exponential backoff, starting at ``backoff`` seconds.
    An interrupted download loses at most about ``documents_per_commit`` responses.
    """

    base_url: str
    connections: int = 8
    pause: float = 0.0
    max_attempts: int = 4
    backoff: float = 1.0
    timeout: float = 30.0
    documents_per_commit: int = 1_000_000

    def __post_init__(self):
        if urlsplit(self.base_url).scheme not in (
            schemes := (*WEB_SCHEMES, *MIRROR_SCHEMES)
        ):
            raise ValueError(
                f"Cannot fetch from {self.base_url!r}; its scheme must be one of {', '.join(schemes)}."
            )

    def connect(self) -> WebConnection | MirrorConnection:
        is_web = urlsplit(self.base_url).scheme in WEB_SCHEMES
        return (
            WebConnection(self.timeout)
            if is_web
            else MirrorConnection(self.base_url.rstrip("/"))
        )

    def ask(
        self, connection: WebConnection | MirrorConnection, endpoint: str
    ) -> tuple[Response, int]:
        """Request an endpoint with retries and return the last response and the number of attempts."""
        url = f"{self.base_url.rstrip('/')}/{endpoint}"
        response, attempts = connection.get(url), 1
        while not response.is_final and attempts < self.max_attempts:
            time.sleep(self.backoff * 2 ** (attempts - 1))
            response = connection.get(url)
            attempts = attempts + 1
        if self.pause:
            time.sleep(self.pause)
        return response, attempts


def split_manifest(manifest: DataFrame, service: WebService) -> list[DataFrame]:
    """Split the manifest into chunks to be fetched and committed sequentially."""
    manifest = materialize(manifest)
    num_chunks = max(ceil(manifest.count() / service.documents_per_commit), 1)
    if num_chunks == 1:
        return [manifest]
    chunk_expr = pmod(xxhash64(*FILE_KEY), lit(num_chunks))
    partitioned = materialize(
        manifest.withColumn("portion", chunk_expr), partition_by=["portion"]
    )
    return [
        partitioned.where(col("portion") == chunk_id) for chunk_id in range(num_chunks)
    ]


def _to_files_table(responses: DataFrame) -> DataFrame:
    return responses.select(
        *_RESULT_SCHEMA.names, xxhash64(*FILE_KEY, "fetched_at").alias("file_id")
    )


def fetch(manifest: DataFrame, service: WebService) -> DataFrame:
    """Request every ``endpoint`` in the manifest and return a files table with ``status`` and ``attempts``.

    A failed request produces a row with a null body instead of failing the job. Every action on the
    result resends the requests, so write it once and read it back.
    """
    num_tasks = ceil(service.connections / _MAX_CONNECTIONS_PER_TASK)
    connections_per_task = service.connections // num_tasks

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection_pool = SimpleQueue()

        def fetch_row(row: dict) -> dict:
            connection = connection_pool.get()
            try:
                response, attempts = service.ask(connection, row["endpoint"])
            finally:
                connection_pool.put(connection)
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            return {
                **row,
                "fetched_at": now,
                "attempts": attempts,
                "status": response.status,
                "body": response.body,
            }

        with ExitStack() as stack, ThreadPoolExecutor(
            connections_per_task
        ) as thread_pool:
            for _ in range(connections_per_task):
                connection_pool.put(stack.enter_context(closing(service.connect())))
            for batch in batches:
                for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
                    rows = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(thread_pool.map(fetch_row, rows)),
                        to_arrow_schema(_RESULT_SCHEMA),
                    )

    return _to_files_table(
        manifest.select(*FILE_KEY, "endpoint")
        .repartition(num_tasks, *FILE_KEY)
        .mapInArrow(fetch_partition, _RESULT_SCHEMA)
    )


def replay(manifest: DataFrame, recorded_files: DataFrame) -> DataFrame:
    """Simulate :func:`fetch` using the latest recorded response per league and file name, even if it is invalid."""
    key = ["league_id", "file_name"]
    latest = first_per_group(
        recorded_files.withColumn("file_name", file_name()), key, newest_first()
    )
    responses = join_null_safe(
        manifest,
        latest.select(*key, coalesce("body", lit("")).alias("body")),
        key,
        "left",
    )
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    status = when(col("body").isNull(), NOT_FOUND).otherwise(FOUND)
    return _to_files_table(
        responses.withColumns({"fetched_at": now, "status": status, "attempts": lit(1)})
    )
