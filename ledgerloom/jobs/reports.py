"""Warehouse reports, most of which are persisted as tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.analytics.balances import monthly_statements
from ledgerloom.functions.spans import Span
from ledgerloom.jobs.prices import current_prices
from ledgerloom.learning.mixes import portfolio_allocations
from ledgerloom.learning.segments import segment_portfolios
from ledgerloom.operators.changes import ledger_versions
from ledgerloom.operators.quality import TABLE_RULES, count_violations
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import (
    HOLDINGS,
    LEDGER,
    LEDGER_VERSIONS,
    MONTHLY_STATEMENTS,
    SEGMENT_PROFILES,
    TOKEN_PRICES,
    UPLOADS,
    USER_SEGMENTS,
)


def write_monthly_statements(
    warehouse: Warehouse, first_month: date, last_month: date
) -> None:
    """Write statements for a range of months, overwriting any existing statements in that range."""
    with warehouse.transaction() as txn:
        statements = monthly_statements(
            txn.read(LEDGER), txn.read(TOKEN_PRICES), first_month, last_month
        )
        txn.replace_span(
            MONTHLY_STATEMENTS, statements, Span(first_month.replace(day=1), last_month)
        )


def write_ledger_versions(warehouse: Warehouse, changes: DataFrame) -> None:
    """Write the version history derived from the ledger and its unmerged changes."""
    with warehouse.transaction() as txn:
        txn.replace(LEDGER_VERSIONS, ledger_versions(txn.read(LEDGER), changes))


def write_segments(warehouse: Warehouse) -> None:
    """Cluster users by their stored holdings, and write the segment assignments and segment profiles."""
    with warehouse.transaction() as txn:
        segments = segment_portfolios(
            portfolio_allocations(txn.read(HOLDINGS), current_prices(txn))
        )
        txn.replace(USER_SEGMENTS, segments.members)
        txn.replace(SEGMENT_PROFILES, segments.profiles)


def integrity_report(warehouse: Warehouse) -> DataFrame:
    """Count constraint violations in the stored tables, since Parquet does not enforce constraints.

    Foreign keys from transactions to uploads are checked only if the uploads table exists.
    """
    snapshot = warehouse.version()
    tables_to_check = [
        table for table in TABLE_RULES if table is not UPLOADS or snapshot.has(UPLOADS)
    ]
    return count_violations({table: snapshot.read(table) for table in tables_to_check})
