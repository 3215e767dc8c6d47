"""Apply and validate the change data capture (CDC) feed of transaction inserts, updates and deletes.

The feed is ordered only by ``seq``. Rows may be duplicated or arrive late, and timestamps may be out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import sum_where
from ledgerloom.functions.decimals import subtract
from ledgerloom.operators.frames import (
    first_per_key,
    select_join_keys,
    prepare_lookup_side,
    semi_join,
    materialize,
    union_by_name,
)
from ledgerloom.operators.holdings import compute_holding_deltas, get_movements
from ledgerloom.operators.timeline import Timeline, last_seen, tally
from ledgerloom.tables import LEDGER, LEDGER_VERSIONS, POSITION, TRANSACTION_FIELDS


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``seq``. Rows with the same ``seq`` are identical, so any one can be kept."""
    return changes.dropDuplicates(["seq"])


def get_final_states(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed transaction, with ``last_seq`` and ``is_deleted``."""
    return first_per_key(changes, ["tx_id"], [F.desc("seq")]).selectExpr(
        "tx_id", "new_row.*", "seq as last_seq", "new_row is null as is_deleted"
    )


def merge_states(ledger: DataFrame, states: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_final_states``. A small change set does not shuffle the ledger."""
    unchanged = ledger.join(states.select("tx_id"), "tx_id", "left_anti")
    return union_by_name(unchanged, states.filter("not is_deleted")).select(
        *LEDGER.columns
    )


def apply_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the full change feed to the ledger. This operation is idempotent."""
    return merge_states(ledger, materialize(get_final_states(changes)))


def ledger_versions(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each transaction's version history (SCD Type 2), including the operation that ended each version."""
    changed_ids = select_join_keys(changes, ["tx_id"])
    unchanged = ledger.join(changed_ids, "tx_id", "left_anti").withColumns(
        {"version": F.lit(1), "valid_from": F.col("created_at")}
    )
    events = (
        _build_event_timeline(ledger.join(changed_ids, "tx_id", "left_semi"), changes)
        .running(version=tally(F.col("new_row").isNotNull()))
        .running(
            next=last_seen(F.struct("changed_at", "op")), before=True, backwards=True
        )
    )
    versions = events.rows.filter("new_row is not null").selectExpr(
        "tx_id",
        "int(version) as version",
        "new_row.*",
        "changed_at as valid_from",
        "next.changed_at as valid_to",
        "next.op as ended_by",
    )
    return union_by_name(unchanged, versions).select(*LEDGER_VERSIONS.columns)


def find_change_feed_gaps(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Find changes whose ``old_row`` differs from the transaction's last known state, indicating a lost change."""
    events = _build_event_timeline(
        semi_join(ledger, changes, ["tx_id"]), changes
    ).running(previous=last_seen(F.struct("seq", "new_row")), before=True)
    old_row = F.col("old_row")
    previous_row = F.col("previous.new_row")
    problem = F.when(old_row.isNull(), "ALREADY_EXISTS").when(
        previous_row.isNull(), "MISSING_ROW"
    )
    return events.rows.filter(
        F.col("seq").isNotNull() & ~old_row.eqNullSafe(previous_row)
    ).select(
        "seq",
        "tx_id",
        problem.otherwise("STALE_OLD_ROW").alias("problem"),
        F.col("previous.seq").alias("previous_seq"),
    )


def reconcile_holdings(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return holdings whose incrementally maintained amount differs from a full recompute of the updated ledger.

    Both totals come from one pass over the ledger: an existing row always counts towards the incremental total,
    and towards the recomputed total only if no change replaces it.
    """
    replaced_ids = prepare_lookup_side(changes.select("tx_id").distinct()).withColumn(
        "is_replaced", F.lit(True)
    )
    entries = union_by_name(
        get_movements(ledger)
        .join(replaced_ids, "tx_id", "left")
        .selectExpr(
            *POSITION,
            "signed_amount",
            "true as in_upkeep",
            "is_replaced is null as in_recount",
        ),
        compute_holding_deltas(deduplicate_changes(changes)).selectExpr(
            *POSITION, "delta as signed_amount", "true as in_upkeep"
        ),
        get_movements(get_final_states(changes)).selectExpr(
            *POSITION, "signed_amount", "true as in_recount"
        ),
    )
    return (
        entries.groupBy(*POSITION)
        .agg(
            sum_where(F.col("in_upkeep"), "signed_amount").alias("maintained_amount"),
            sum_where(F.col("in_recount"), "signed_amount").alias("recounted_amount"),
        )
        .filter("maintained_amount != recounted_amount")
        .withColumn("drift", subtract("maintained_amount", "recounted_amount"))
    )


def _build_event_timeline(ledger: DataFrame, changes: DataFrame) -> Timeline:
    """Build each transaction's event timeline: its existing ledger row (null ``seq``), followed by its changes."""
    initial_events = ledger.select(
        "tx_id",
        F.struct(*TRANSACTION_FIELDS).alias("new_row"),
        F.col("created_at").alias("changed_at"),
    )
    return Timeline(
        union_by_name(deduplicate_changes(changes), initial_events),
        ["tx_id"],
        ["seq"],
        like=changes,
    )
