"""Streaming upsert sink with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.incremental.derived import DerivedTable, UpdateFn
from touchline.incremental.keyed_table import MAX_PATCHES, KeyedTable
from touchline.operators.sizing import Transform
from touchline.runtime import tune_local_shuffle_partitions
from touchline.sources.filesystem import StoragePath

# A season's state does not fit on the heap, so use RocksDB with changelog checkpointing. Session settings
# override these defaults, and an existing checkpoint keeps the state store provider that created it.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertSink:
    """Sink that upserts an update-mode stream by ``key`` into the table at ``folder``.

    Each micro-batch writes only its changed keys, using the batch ID as the table version.
    A batch replayed after a restart writes nothing if its version is already committed, and is rewritten
    if it was interrupted. Use ``insert_only`` for streams that emit each key only once.
    """

    def __init__(
        self,
        updates: DataFrame,
        key: Sequence[str],
        folder: StoragePath,
        max_patches: int = MAX_PATCHES,
        insert_only: bool = False,
    ):
        self.updates = updates
        self.table = KeyedTable(
            folder, key, updates.schema.toNullable(), max_patches, insert_only
        )
        self.checkpoint = folder / "_checkpoint"
        self.derived: list[DerivedTable] = []

    def derive(
        self,
        folder: StoragePath,
        scope: Sequence[str],
        transform: Transform,
        key: Sequence[str] | None = None,
        update_fn: UpdateFn | None = None,
    ) -> DerivedTable:
        """Register and return a table derived from this sink's table."""
        self.derived.append(
            DerivedTable(self.table, folder, scope, transform, key, update_fn)
        )
        return self.derived[-1]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table."""
        query = self._start(self._write_batch, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a query that triggers every ``interval`` and refreshes the derived tables after each micro-batch."""

        def write_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
            self._write_batch(batch_df, batch_id)
            for table in self.derived:
                table.catch_up()

        return self._start(write_and_refresh, processingTime=interval)

    def _start(
        self, write_batch: Callable[[DataFrame, int], None], **trigger_options
    ) -> StreamingQuery:
        tables = [self.table, *(derived.table for derived in self.derived)]
        if any(table.exists() for table in tables) and not self.checkpoint.exists():
            raise FileNotFoundError(
                f"{self.checkpoint} is gone, so the table cannot be continued; use a new folder."
            )
        spark = self.updates.sparkSession
        tune_local_shuffle_partitions(spark)
        for config_key, default in STATE_DEFAULTS.items():
            spark.conf.set(config_key, spark.conf.get(config_key, default))
        writer = self.updates.writeStream.outputMode("update").option(
            "checkpointLocation", str(self.checkpoint)
        )
        return writer.trigger(**trigger_options).foreachBatch(write_batch).start()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_number():
            self.table.write_patch(batch_df, batch_id)
        else:
            # The state stores commit a batch only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
