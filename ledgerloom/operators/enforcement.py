"""Validate a change feed against the ledger's constraints and ownership rule, as if applied sequentially.

A change's outcome depends on earlier changes only through its transaction and its external id. Transactions
that never conflict on an external id are therefore validated in parallel, and only changes within the same
conflict group are processed sequentially. All order-independent checks run in SQL first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.changes import deduplicate_changes
from ledgerloom.operators.components import find_conflict_groups
from ledgerloom.operators.frames import (
    select_join_keys,
    prepare_lookup_side,
    semi_join,
    semi_join_each,
    materialize,
    union_by_name,
)
from ledgerloom.operators.quality import TRANSACTION_RULES
from ledgerloom.operators.timeline import Timeline, last_seen
from ledgerloom.tables import EXTERNAL_ID, LEDGER_CHANGES, TRANSACTION_FIELDS


def validate_changes(
    changes: DataFrame, ledger: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate changes and assign each an ``outcome``, evaluated in ``seq`` order.

    ``old_row`` is set to the row actually stored before the change. The outcome is the first match among
    MISSING_ROW, NOT_OWNER, INVALID, DUPLICATE, UNKNOWN_USER and UNKNOWN_TOKEN, otherwise APPLIED. Rejected
    changes have no effect. A null actor denotes the service, which may modify any row.
    """
    changes = materialize(_with_row_errors(deduplicate_changes(changes), tokens, users))
    existing = materialize(
        semi_join_each(
            ledger,
            select_join_keys(changes, ["tx_id"]),
            select_join_keys(changes.select("new_row.*"), EXTERNAL_ID),
        )
        .dropDuplicates(["tx_id"])
        .select("tx_id", F.struct(*TRANSACTION_FIELDS).alias("new_row"))
    )
    events = union_by_name(changes, existing).select(
        "seq",
        "op",
        "tx_id",
        "actor_id",
        "new_row.user_id",
        "fault",
        "unknown",
        _unique_key().alias("claim"),
    )
    groups = find_conflict_groups(
        events.selectExpr("tx_id as node", "claim").dropna()
    ).toDF("tx_id", "group")
    grouped_events = events.join(groups, "tx_id", "left").withColumn(
        "group", F.coalesce("group", "tx_id")
    )
    outcomes = _resolve_outcomes_in_order(
        grouped_events.repartition("group").sortWithinPartitions("group", "seq")
    )

    history = union_by_name(
        materialize(changes.join(outcomes, "seq")),
        existing.withColumn("outcome", F.lit("APPLIED")),
    )
    applied_state = F.when(F.col("outcome") == "APPLIED", F.struct("new_row"))
    return (
        Timeline(history, ["tx_id"], ["seq"])
        .running(stored=last_seen(applied_state), before=True)
        .rows.filter("seq is not null")
        .withColumn("old_row", F.col("stored.new_row"))
        .select(*LEDGER_CHANGES.columns, "outcome")
    )


def _unique_key() -> Column:
    fields = [F.col("new_row")[name].alias(name) for name in EXTERNAL_ID]
    return F.when(
        fields[0].isNotNull() & fields[1].isNotNull(), F.to_json(F.struct(*fields))
    )


def _with_row_errors(
    changes: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Add error columns for each new row. Precedence is ``fault``, then DUPLICATE, then ``unknown``."""
    normalized = changes.drop("old_row").withColumn(
        "new_row", F.when(F.col("op") != "DELETE", F.col("new_row"))
    )
    flattened = normalized.select("*", "new_row.*")
    known_users = (
        semi_join(users.select("user_id"), flattened, ["user_id"])
        .distinct()
        .withColumn("has_user", F.lit(True))
    )
    known_tokens = tokens.selectExpr(
        "symbol as token_symbol", "true as has_token"
    ).distinct()

    def violates_foreign_key(key_col: str, flag_col: str) -> Column:
        return F.col(flag_col).isNull() & (
            F.col(key_col).isNotNull() | (F.col("op") != "UPDATE")
        )

    owner_mismatch = F.expr(
        "new_row is not null and actor_id is not null and not actor_id <=> user_id"
    )
    row_error = F.when(owner_mismatch, "NOT_OWNER").when(
        F.size(TRANSACTION_RULES.broken()) > 0, "INVALID"
    )
    foreign_key_error = F.when(
        violates_foreign_key("user_id", "has_user"), "UNKNOWN_USER"
    ).when(violates_foreign_key("token_symbol", "has_token"), "UNKNOWN_TOKEN")
    return (
        flattened.join(prepare_lookup_side(known_users), "user_id", "left")
        .join(known_tokens, "token_symbol", "left")
        .select(
            *normalized.columns,
            row_error.alias("fault"),
            foreign_key_error.alias("unknown"),
        )
    )


def _resolve_outcomes_in_order(events: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each change.

    Events must be sorted by group and ``seq``, with each group's existing rows (null ``seq``) first.
    """

    def resolve_outcome(
        event: dict, rows_by_tx_id: dict[str, dict], tx_ids_by_key: dict[str, str]
    ) -> str:
        current = rows_by_tx_id.get(event["tx_id"])
        if event["op"] != "INSERT":
            if current is None:
                return "MISSING_ROW"
            if event["actor_id"] not in (None, current["user_id"]):
                return "NOT_OWNER"
        if event["op"] == "DELETE":
            return "APPLIED"
        has_key_conflict = (
            tx_ids_by_key.get(event["claim"], event["tx_id"]) != event["tx_id"]
        )
        is_duplicate = has_key_conflict or (
            event["op"] == "INSERT" and current is not None
        )
        return event["fault"] or (
            "DUPLICATE" if is_duplicate else event["unknown"] or "APPLIED"
        )

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group, rows_by_tx_id, tx_ids_by_key = None, {}, {}
        for batch in batches:
            outcomes = []
            for event in batch.to_pylist():
                if event["group"] != group:
                    group = event["group"]
                    rows_by_tx_id = {}
                    tx_ids_by_key = {}
                outcomes.append(
                    "APPLIED"
                    if event["seq"] is None
                    else resolve_outcome(event, rows_by_tx_id, tx_ids_by_key)
                )
                if outcomes[-1] == "APPLIED":
                    tx_ids_by_key.pop(
                        rows_by_tx_id.pop(event["tx_id"], {}).get("claim"), None
                    )
                    if event["op"] != "DELETE":
                        rows_by_tx_id[event["tx_id"]] = event
                    if event["claim"]:
                        tx_ids_by_key[event["claim"]] = event["tx_id"]
            yield pa.record_batch(
                {"seq": batch["seq"], "outcome": pa.array(outcomes, pa.string())}
            )

    return events.mapInArrow(resolve_partition, "seq bigint, outcome string")
