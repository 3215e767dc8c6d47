"""Apply each micro-batch of a stream to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.frames import materialize, union_by_name, temporary_pins
from ledgerloom.sources.warehouse import Transaction, Warehouse


def wall_clock() -> datetime:
    """Return the current UTC time. Streams that need it accept a ``clock``, so a replay can inject its own."""
    return datetime.now(timezone.utc)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, in one transaction per batch.

    The batch ID is committed with its writes, so a batch that Spark replays after a restart is skipped.
    The checkpoint is stored in the warehouse under ``name``. ``every`` is the trigger interval, such as
    "5 minutes"; if omitted, the query processes all available data and stops.
    """
    batch_id_key = f"stream.{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_pins(warehouse.spark):
            # Materializing evaluates the upstream plan once and moves the batch out of the
            # streaming session, where adaptive query execution is disabled.
            materialized_batch = materialize(batch, warehouse.spark)
            with warehouse.transaction() as txn:
                if batch_id > txn.marks.get(batch_id_key, -1):
                    process_batch(txn, materialized_batch)
                    txn.marks[batch_id_key] = batch_id

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
        .start()
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger. Merge it with other inputs to run batches while they are idle."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


def merge_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, each in its own struct column, so they share one checkpoint."""
    return union_by_name(
        *(stream.select(F.struct("*").alias(name)) for name, stream in streams.items())
    )


def extract_stream_rows(batch: DataFrame, name: str) -> DataFrame:
    """Extract the rows of the named input stream from a merged batch."""
    return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")
