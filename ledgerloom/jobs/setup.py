"""Bootstrap a warehouse from existing tables, and run table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.frames import first_per_key, materialize
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.sources.files import FileSystem
from ledgerloom.sources.parquet import is_warehouse_table, read_table, table_path
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import (
    APP_USERS,
    EXPORT_REQUESTS,
    HOLDINGS,
    LATEST_VALUES,
    LEDGER,
    TOKEN_PRICES,
    TOKENS,
    VALUE_HISTORY,
    Table,
)

SEED_TABLES = (
    APP_USERS,
    TOKENS,
    LEDGER,
    TOKEN_PRICES,
    VALUE_HISTORY,
    LATEST_VALUES,
    EXPORT_REQUESTS,
)


def initialise(warehouse: Warehouse, source_dir: str) -> None:
    """Load the seed tables found in ``source_dir`` into partitioned warehouse tables, and compute the holdings."""
    fs = FileSystem(warehouse.spark, source_dir)
    available_tables = [
        table for table in SEED_TABLES if fs.exists(table_path(source_dir, table))
    ]
    with warehouse.transaction() as txn:
        for table in available_tables:
            if not txn.has(table):
                txn.replace(table, read_table(warehouse.spark, source_dir, table))
        rebuild_holdings(warehouse)


def register_external_tables(
    warehouse: Warehouse, source_dir: str, *tables: Table
) -> None:
    """Register tables from a directory or another warehouse as the initial state, without copying their data.

    Tables that already exist in the warehouse are skipped.
    """
    source = Warehouse(warehouse.spark, source_dir).version()
    with warehouse.transaction() as txn:
        for table in tables:
            if not txn.has(table):
                txn.adopt(
                    table,
                    (
                        source.folders(table)
                        if is_warehouse_table(source, table)
                        else [table_path(source_dir, table)]
                    ),
                )


def rebuild_holdings(warehouse: Warehouse) -> None:
    """Recompute the holdings table from the full ledger."""
    with warehouse.transaction() as txn:
        txn.replace(HOLDINGS, compute_holdings(txn.read(LEDGER)))


def update_users(warehouse: Warehouse, accounts: DataFrame) -> None:
    """Upsert opened or closed accounts. When an account has duplicate rows, the closed one takes precedence."""
    accounts = first_per_key(
        accounts.dropna(subset=APP_USERS.key),
        APP_USERS.key,
        [F.desc("deleted_at"), "created_at"],
    )
    with warehouse.transaction() as txn:
        txn.upsert(APP_USERS, materialize(accounts))


def compact_tables(warehouse: Warehouse, *tables: Table) -> None:
    """Compact partitions fragmented by multiple appends, committing each table separately."""
    for table in tables:
        with warehouse.transaction() as txn:
            fragmented = frozenset(
                partition
                for partition, dir_count in txn.stored_partitions(table).items()
                if dir_count > 1
            )
            txn.replace(table, txn.read(table, fragmented), fragmented)
