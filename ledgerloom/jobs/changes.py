"""Apply the change data capture (CDC) feed to the ledger, holdings and audit log.

Each job tracks the changes it has processed, so replayed and late-arriving changes are safe to apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spans import Span
from ledgerloom.operators.audit import audit_changes
from ledgerloom.operators.changes import deduplicate_changes, get_final_states
from ledgerloom.operators.enforcement import validate_changes
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    semi_join,
    materialize,
    get_column_span,
    union_by_name,
)
from ledgerloom.operators.holdings import compute_changed_holdings, prune_change_fields
from ledgerloom.sources.warehouse import Partitions, Transaction, Snapshot, Warehouse
from ledgerloom.tables import (
    APP_USERS,
    AUDIT_LOG,
    CHANGE_OUTCOMES,
    COUNTED_CHANGES,
    HOLDINGS,
    LAST_HOLDING_CHANGES,
    LAST_TRANSACTION_CHANGES,
    LEDGER,
    TOKENS,
    Table,
)


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, enforce: bool = False
) -> None:
    """Update the audit log, the ledger and the holdings in one commit.

    By default, changes describe completed writes and are applied as is. With ``enforce``, they are validated first:
    those that violate a constraint or the owner-only rule are rejected, and every outcome is recorded.
    """
    with warehouse.transaction() as txn:
        if change_span := get_column_span(changes, "changed_at"):
            if enforce:
                changes = _filter_applicable_changes(txn, changes, change_span)
            log_changes(warehouse, changes, change_span)
            merge_into_ledger(warehouse, changes)
            maintain_holdings(warehouse, changes, change_span)


def merge_into_ledger(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge each transaction's highest-``seq`` change, rewriting the buckets of its old and new owner.

    The last ``seq`` of a deleted transaction is kept as a tombstone, so a late change cannot reinsert it.
    """
    with warehouse.transaction() as txn:
        states = get_final_states(changes)
        if txn.has(LAST_TRANSACTION_CHANGES):
            applied = semi_join(txn.read(LAST_TRANSACTION_CHANGES), changes, LEDGER.key)
            applied = prepare_lookup_side(
                applied.withColumnRenamed("last_seq", "applied_seq")
            )
            states = states.join(applied, LEDGER.key, "left").filter(
                "applied_seq is null or applied_seq < last_seq"
            )
        states = materialize(states)
        txn.upsert(LAST_TRANSACTION_CHANGES, states)
        txn.upsert(
            LEDGER, states, F.col("is_deleted"), _buckets_to_rewrite(txn, states)
        )


def maintain_holdings(
    warehouse: Warehouse, changes: DataFrame, change_span: Span | None = None
) -> None:
    """Incrementally upsert or delete the holdings affected by ``changes``, without reading the ledger.

    Pass the range of ``changed_at`` as ``change_span`` if it is already known.
    """
    with warehouse.transaction() as txn:
        if (
            change_span := change_span or get_column_span(changes, "changed_at")
        ) is None:
            return
        new_changes = materialize(
            filter_new_changes(
                txn, COUNTED_CHANGES, prune_change_fields(changes), change_span
            )
        )
        txn.append(COUNTED_CHANGES, new_changes, change_span)
        owners = new_changes.select(
            F.explode(F.array("old_row.user_id", "new_row.user_id")).alias("user_id")
        ).dropna()
        if buckets := txn.partitions(HOLDINGS, owners):
            holdings, last_changes = (
                txn.read(table, buckets) for table in (HOLDINGS, LAST_HOLDING_CHANGES)
            )
            changed_holdings = materialize(
                compute_changed_holdings(holdings, new_changes, last_changes)
            )
            txn.upsert(HOLDINGS, changed_holdings, F.col("removed"), buckets)
            txn.upsert(LAST_HOLDING_CHANGES, changed_holdings, partitions=buckets)


def log_changes(
    warehouse: Warehouse, changes: DataFrame, change_span: Span | None = None
) -> None:
    """Append one audit row per change."""
    with warehouse.transaction() as txn:
        if change_span := change_span or get_column_span(changes, "changed_at"):
            txn.append(
                AUDIT_LOG,
                audit_changes(filter_new_changes(txn, AUDIT_LOG, changes, change_span)),
                change_span,
            )


def filter_new_changes(
    snapshot: Snapshot, table: Table, changes: DataFrame, change_span: Span
) -> DataFrame:
    """Return deduplicated changes whose ``seq`` is not yet in ``table``, which is partitioned by change time.

    A duplicate has the same timestamp as its original, so the scan can be pruned to ``change_span``.
    """
    return deduplicate_changes(
        changes.join(
            snapshot.read(table, change_span).select("seq"), "seq", "left_anti"
        )
    )


def _buckets_to_rewrite(txn: Transaction, states: DataFrame) -> Partitions:
    """Return the old and new owners' buckets. An external ledger is fully rewritten, so it needs no owner lookup."""
    upserts = states.filter("not is_deleted")
    if txn.is_adopted(LEDGER) and not upserts.isEmpty():
        return txn.all_buckets
    return txn.partitions(
        LEDGER, union_by_name(upserts, semi_join(txn.read(LEDGER), states, LEDGER.key))
    )


def _filter_applicable_changes(
    txn: Transaction, changes: DataFrame, change_span: Span
) -> DataFrame:
    pending = filter_new_changes(txn, CHANGE_OUTCOMES, changes, change_span)
    validated = materialize(
        validate_changes(pending, *map(txn.read, (LEDGER, TOKENS, APP_USERS)))
    )
    is_applied = F.col("outcome") == "APPLIED"
    outcomes = validated.withColumn(
        "stored", F.when(is_applied, F.col("new_row")).otherwise(F.col("old_row"))
    )
    txn.append(
        CHANGE_OUTCOMES,
        outcomes.select("seq", "tx_id", "changed_at", "outcome", "stored.*"),
        change_span,
    )
    return validated.filter(is_applied)
