"""Shared streaming infrastructure: file sources, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.operators.versioned_table import VersionedTable
from tillwise.sources.storage import is_file
from tillwise.sources.tables import SCHEMAS, table_path, write_table

# Maximum input size per micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 << 30

# State never expires, so store it on disk in RocksDB rather than on the heap. Session config overrides these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    if is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table in ``data_dir`` as a stream."""
    return stream_files(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name], files_per_batch
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store all recovery state, including checkpoints, in one directory.

    On restart, Spark replays the last batch with the same batch ID. For exactly-once results, ``absorb`` depends
    only on state written by earlier batches and writes its output under the current batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose new and updated rows are passed to ``absorb``."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and update the stored outputs."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the job's queries with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
        )
        return [self._start(writer, "main", trigger)]

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        queries = self.start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _start(
        self, writer: DataStreamWriter, checkpoint_name: str, trigger: dict[str, Any]
    ) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{checkpoint_name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _append(self, df: DataFrame, table_name: str, batch_id: int) -> None:
        """Append a batch to a plain Parquet table as its own partition, which is overwritten on replay."""
        write_table(df, f"{self.folder}/{table_name}/batch={batch_id}")


class StatefulStreamJob(StreamJob):
    """A job that aggregates in Spark's state store and maintains one ``table``; batch cost scales with rows changed."""

    table: VersionedTable

    @abstractmethod
    def store(self, changed: DataFrame, batch_id: int) -> None:
        """Write the next table version from the changed aggregate rows, evaluating all of them once."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits state during evaluation, so the batch must be evaluated even if it was already written.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        # A query copies the session config on start, so the config can be restored immediately afterwards.
        conf = stream_df.sparkSession.conf
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        try:
            return super().start(stream_df, **trigger)
        finally:
            for key in unset_keys:
                conf.unset(key)
