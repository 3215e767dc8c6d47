"""Parquet streaming sources, either live or replayed from a recorded table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import prepare, new_scratch_path
from ledgerloom.tables import Table


def read_feed(
    spark: SparkSession, feed_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's schema."""
    reader = prepare(spark).readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(feed_dir))


def replay(df: DataFrame, table: Table, num_batches: int = 3) -> DataFrame:
    """Replay a recorded feed as a stream of micro-batches.

    Each task splits its partition into one file per batch. There is no sort or shuffle, so
    duplicate and late rows arrive as originally recorded.
    """
    spark = df.sparkSession
    feed_dir = new_scratch_path(spark, table.name)
    rows_per_file = math.ceil(
        df.count() / num_batches / max(1, df.rdd.getNumPartitions())
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(feed_dir)
    file_count = len(spark.read.schema(table.ddl).parquet(feed_dir).inputFiles())
    return read_feed(spark, feed_dir, table, math.ceil(file_count / num_batches))
