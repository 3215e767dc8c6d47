"""Queries that apply, audit and validate the ledger's change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import changes as jobs
from ledgerloom.jobs.reports import write_ledger_versions
from ledgerloom.operators import changes
from ledgerloom.operators.audit import field_changes
from ledgerloom.operators.holdings import with_signed_amount
from ledgerloom.plans.defaults import create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import (
    APP_USERS,
    AUDIT_LOG,
    CHANGE_OUTCOMES,
    HOLDINGS,
    LEDGER,
    LEDGER_CHANGES,
    LEDGER_VERSIONS,
    TOKENS,
)


def apply_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the ledger and return the updated ledger."""
    warehouse = create_warehouse(spark, data_dir, LEDGER)
    jobs.merge_into_ledger(warehouse, read_table(spark, data_dir, LEDGER_CHANGES))
    return with_signed_amount(warehouse.read(LEDGER))


def enforce_ledger_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only changes that satisfy the ledger's constraints; return each change's outcome and resulting transaction."""
    warehouse = create_warehouse(spark, data_dir, HOLDINGS, TOKENS, APP_USERS)
    jobs.apply_changes(
        warehouse, read_table(spark, data_dir, LEDGER_CHANGES), enforce=True
    )
    return warehouse.read(CHANGE_OUTCOMES).drop("changed_at")


def maintain_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize holdings from the ledger, update them incrementally from the change feed, and return them."""
    warehouse = create_warehouse(spark, data_dir, HOLDINGS)
    jobs.maintain_holdings(warehouse, read_table(spark, data_dir, LEDGER_CHANGES))
    return warehouse.read(HOLDINGS)


def write_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every change with its before and after images, and return the audit log."""
    warehouse = create_warehouse(spark, data_dir)
    jobs.log_changes(warehouse, read_table(spark, data_dir, LEDGER_CHANGES))
    return warehouse.read(AUDIT_LOG)


def ledger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every transaction."""
    warehouse = create_warehouse(spark, data_dir, LEDGER)
    write_ledger_versions(warehouse, read_table(spark, data_dir, LEDGER_CHANGES))
    return warehouse.read(LEDGER_VERSIONS)


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes to transactions, with the old value, the new value and who made the change."""
    return field_changes(
        changes.deduplicate_changes(read_table(spark, data_dir, LEDGER_CHANGES))
    )


def change_feed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change events that indicate an earlier event is missing from the feed."""
    return changes.find_change_feed_gaps(
        *read_tables(spark, data_dir, LEDGER, LEDGER_CHANGES)
    )


def reconcile_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings whose incrementally maintained state differs from a full recomputation."""
    return changes.reconcile_holdings(
        *read_tables(spark, data_dir, LEDGER, LEDGER_CHANGES)
    )
