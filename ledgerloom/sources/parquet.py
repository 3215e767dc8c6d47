"""Read input tables stored at ``<data_dir>/<table name>.parquet``, each a file or a directory of files.

If the data directory is a warehouse, its tables are read from the latest committed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import FileSystem
from ledgerloom.sources.warehouse import Snapshot, Warehouse
from ledgerloom.tables import Table


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema; columns missing from the files are null."""
    return read_tables(spark, data_dir, table)[0]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables, using the same snapshot for all warehouse tables."""
    snapshot = Warehouse(spark, data_dir).version()

    def read_parquet(table: Table) -> DataFrame:
        return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))

    return [
        (
            snapshot.read(table)
            if is_warehouse_table(snapshot, table)
            else read_parquet(table)
        )
        for table in tables
    ]


def is_warehouse_table(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table should be read from the warehouse snapshot, even if it is empty there."""
    if snapshot.has(table) or not snapshot.number:
        return snapshot.has(table)
    return not FileSystem(snapshot.spark, snapshot.root).exists(
        table_path(snapshot.root, table)
    )
