"""Delete closed accounts together with all the rows they own."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.operators.access import get_closed_accounts, exclude_users
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    union_by_name,
    temporary_pins,
)
from ledgerloom.sources.warehouse import Snapshot, Warehouse
from ledgerloom.tables import Table

# Purge the accounts table last, so a rerun after an interruption can still identify the users to purge.
# The audit log is excluded: it is retained after account deletion, and the purge does not write to it.
PURGED_TABLES = [
    tables.LEDGER,
    tables.HOLDINGS,
    tables.UPLOAD_FILES,
    tables.UPLOAD_MANIFEST,
    tables.UPLOADS,
    tables.UPLOAD_ERRORS,
    tables.INSERT_OUTCOMES,
    tables.CHANGE_OUTCOMES,
    tables.VALUE_HISTORY,
    tables.BASELINE_VALUES,
    tables.LATEST_VALUES,
    tables.LEADERBOARD_SNAPSHOTS,
    tables.EXPORT_REQUESTS,
    tables.LAST_HOLDING_CHANGES,
    tables.LEDGER_VERSIONS,
    tables.MONTHLY_STATEMENTS,
    tables.USER_SEGMENTS,
    tables.LIVE_VALUES,
    tables.TICK_VALUES,
    tables.OPENING_IDS,
    tables.OPENING_VALUES,
    tables.APP_USERS,
]


def purge_deleted_users(warehouse: Warehouse) -> DataFrame:
    """Rewrite the partitions containing closed accounts, and return removed and retained row counts per table.

    Each table is committed separately, so a rerun rewrites only the remaining tables. Historical leaderboards
    are not reranked. ``Warehouse.unused_folders`` lists the directories that still contain the purged rows.
    """
    snapshot = warehouse.version()
    target_tables = [
        table
        for table in PURGED_TABLES
        if snapshot.has(table) or table is tables.APP_USERS
    ]
    with temporary_pins(warehouse.spark):
        closed_accounts = prepare_lookup_side(
            get_closed_accounts(snapshot.read(tables.APP_USERS))
        )
        purge_stats = (
            _read_user_ids(snapshot, target_tables)
            .join(closed_accounts, "user_id", "left_semi")
            .groupBy("table_name")
            .agg(F.count("*"), F.count_distinct("user_id"), F.collect_set("partition"))
        )
        removed = {
            name: (rows, users, frozenset(partitions))
            for name, rows, users, partitions in purge_stats.collect()
        }
        for table in target_tables:
            if partitions := removed.setdefault(table.name, (0, 0, None))[2]:
                with warehouse.transaction() as txn:
                    txn.replace(
                        table,
                        exclude_users(txn.read(table, partitions), closed_accounts),
                        partitions,
                    )
                    txn.wait()

    retained_counts = dict(
        _read_user_ids(warehouse.version(), target_tables)
        .groupBy("table_name")
        .count()
        .collect()
    )
    report = [
        (name, rows, retained_counts.get(name, 0), users)
        for name, (rows, users, _) in removed.items()
    ]
    column_names = ["table_name", "rows_removed", "rows_kept", "users_removed"]
    return warehouse.spark.createDataFrame(
        pa.table(list(map(list, zip(*report))), column_names)
    )


def _read_user_ids(snapshot: Snapshot, user_tables: list[Table]) -> DataFrame:
    def select_user_ids(table: Table) -> DataFrame:
        location_columns = F.lit(table.name).alias("table_name"), snapshot.partition_of(
            table
        ).alias("partition")
        return snapshot.read(table).select(*location_columns, "user_id")

    return union_by_name(*map(select_user_ids, user_tables))
