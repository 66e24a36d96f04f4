"""A Parquet file streaming source, with helpers to start and resume queries over it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairprep.session import default_settings, small_batches, task_count
from pairprep.sources.keyed_table import KeyedTable
from pairprep.sources.layouts import Layout
from pairprep.workers import ship_package

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Rows may arrive weeks late, so there is no watermark. State is unbounded, so store it on disk.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class Feed:
    """A file source that reads ``inbox`` recursively and tracks processed files in ``checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps running. Without one, it
    processes the available files and stops, and the next run resumes from the checkpoint. With
    ``expire_after``, a query deletes the table parts it wrote once they have been obsolete for
    that many writes.
    """

    spark: SparkSession
    inbox: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int = 10_000
    expire_after: int | None = None

    def read(self, layout: Layout) -> DataFrame:
        reader = self.spark.readStream.schema(layout.required)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(str(self.inbox), recursiveFileLookup=True)

    def append_to(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet table; the sink's metadata log provides exactly-once semantics."""
        return self._start(df.writeStream.format("parquet").option("path", str(path)))

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to ``write_batch``, which must be idempotent."""
        return self._start(df.writeStream.outputMode(mode).foreachBatch(write_batch))

    def tidy(self, table: KeyedTable) -> None:
        if self.expire_after is not None:
            table.expire(self.expire_after)

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", str(self.checkpoint)).trigger(
            **trigger
        )
        ship_package(self.spark)
        shuffle_settings = {"spark.sql.shuffle.partitions": str(task_count(self.spark))}
        provider = self.spark.conf.get(
            _STATE_STORE_PROVIDER_KEY,
            _ROCKSDB_STATE_SETTINGS[_STATE_STORE_PROVIDER_KEY],
        )
        state_settings = (
            _ROCKSDB_STATE_SETTINGS
            if provider == _ROCKSDB_STATE_SETTINGS[_STATE_STORE_PROVIDER_KEY]
            else {}
        )
        with default_settings(
            self.spark, state_settings | shuffle_settings
        ), small_batches(self.spark):
            return writer.start()
