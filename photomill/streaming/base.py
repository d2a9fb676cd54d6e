"""Shared streaming components: a file source, checkpointing, and append and upsert sinks."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from typing import ClassVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from photomill.cluster import use_default_settings, use_scan_settings
from photomill.sources.commits import KeyedTable
from photomill.sources.locations import child, escape_glob, qualify_uri
from photomill.sources.tables import read_parquet

# Events can arrive days late and must still count exactly once, so no watermark evicts IDs.
# RocksDB keeps this unbounded state on disk, and each batch uploads only its changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local or mounted file system, Spark's default checkpoint manager spawns a process per file.
_CHECKPOINT_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def read_parquet_stream(
    spark: SparkSession, source_uri: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(escape_glob(source_uri))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each non-null key over the lifetime of the stream.

    Streaming deduplication shuffles all duplicates of a key to one task before dropping them.
    Deduplicating each Arrow batch before the shuffle keeps hot keys from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob(ABC):
    """A job that stores its checkpoint and output under one URI and resumes from it on restart."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` ("1 minute") or, if None, availableNow."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", child(self.uri, "checkpoint")
        )
        is_local_fs = qualify_uri(self.spark, self.uri).startswith("file:")
        default_conf = _ROCKSDB_STATE_CONF | (
            _CHECKPOINT_MANAGER_CONF if is_local_fs else {}
        )
        with use_scan_settings(self.spark), use_default_settings(
            self.spark, default_conf
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the stream and return a writer configured for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all committed batches."""


class AppendJob(StreamJob):
    """A job that appends to a table using Spark's exactly-once file sink."""

    fields: ClassVar[str]

    @abstractmethod
    def new_rows(self, stream: DataFrame) -> DataFrame:
        """Return the stream of rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sink = self.new_rows(stream).writeStream.format("parquet")
        return sink.option("path", child(self.uri, "table"))

    def result(self) -> DataFrame:
        return read_parquet(self.spark, child(self.uri, "table"), self.fields)


class UpsertJob(StreamJob):
    """A job that idempotently upserts changed rows into a keyed table, skipping batch replays."""

    fields: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    # Number of change batches to accumulate before compacting them into a snapshot.
    compact_every: int = 100

    def changed_rows(self, stream: DataFrame) -> DataFrame:
        """Return the stream of changes to write in update mode."""
        return stream

    def merge(self, batch: DataFrame, table: KeyedTable) -> DataFrame:
        """Return the rows to upsert for a micro-batch, given the table's current state."""
        return batch

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.changed_rows(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, child(self.uri, "table"), self.fields, self.keys)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        table, batch_number = self._table, batch_id + 1
        if batch_number <= table.last_batch():
            # Evaluate the replayed batch anyway, or Spark's state store will not advance.
            batch.write.format("noop").mode("append").save()
        else:
            table.upsert(self.merge(batch, table), batch_number)
        table.compact(self.compact_every)
