"""Helpers for reading loans as a stream and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from countylens.session import batched_listing_conf, overridden
from countylens.sources.schemas import TABLE_COLUMNS, to_ddl

# RocksDB state store that uploads only each batch's changes and skips row counting on writes.
_ROCKSDB_STATE_CONF = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file stream reader that, unlike Spark's default, does not skip old files."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_loan_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream loan rows from the Parquet files that arrive in ``path`` or its subdirectories."""
    reader = file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.schema(to_ddl(TABLE_COLUMNS["loans"])).parquet(path)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location (``progress``) and trigger settings of a streaming job.

    ``every`` is the trigger interval, e.g. ``"5 minutes"``; if unset, the job processes the available data and stops.
    ``after_batch`` is called with each batch ID after the results are written and before the batch is committed.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the job's first run.
    """

    progress: str
    every: str | None = None
    after_batch: Callable[[int], None] | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` per micro-batch. ``large_state`` moves state off-heap to RocksDB."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)
            if self.after_batch is not None:
                self.after_batch(batch_id)

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.progress)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        conf = batched_listing_conf(stream_df.sparkSession)
        if large_state:
            conf |= {
                f"spark.sql.streaming.stateStore.{key}": value
                for key, value in _ROCKSDB_STATE_CONF.items()
            }
        if self.state_partitions is not None:
            conf["spark.sql.shuffle.partitions"] = self.state_partitions
        with overridden(stream_df.sparkSession, conf):
            return writer.start()
