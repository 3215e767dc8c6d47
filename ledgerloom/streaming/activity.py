"""Streaming aggregations over the change feed: token flows and edit sessions.

Each change is counted exactly once, even if late or duplicated, so no watermark is set. Instead of using
streaming state, each stream deduplicates against a table of processed changes partitioned by day, and a
batch reads only the days it covers.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import sum_where
from ledgerloom.functions.flows import is_inflow, signed_amount
from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import instant, period_index
from ledgerloom.jobs.changes import filter_new_changes
from ledgerloom.operators.frames import (
    semi_join,
    materialize,
    get_column_span,
    union_by_name,
)
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream
from ledgerloom.tables import (
    CHANGES_IN_FLOWS,
    CHANGES_IN_SESSIONS,
    EDIT_SESSIONS,
    TOKEN_FLOWS,
    Table,
)

SESSION_GAP = timedelta(minutes=30)

_SESSION_COUNTS = {
    "inserts": "op = 'INSERT'",
    "updates": "op = 'UPDATE'",
    "deletes": "op = 'DELETE'",
    "foreign_changes": "old_row.user_id != actor_id or new_row.user_id != actor_id",
}


def token_flows(
    changes: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate inflow and outflow of inserted transactions per token and sliding window. Input must be deduplicated."""
    return (
        changes.filter("op = 'INSERT' and new_row.token_symbol is not null")
        .select(
            "changed_at", "new_row.token_symbol", "new_row.tx_type", "new_row.amount"
        )
        .groupBy(
            F.window("changed_at", window_duration, slide_duration), "token_symbol"
        )
        .agg(
            F.count("*").alias("tx_count"),
            sum_where(is_inflow(), "amount").alias("inflow"),
            sum_where(~is_inflow(), "amount").alias("outflow"),
            F.sum(signed_amount()).alias("net_flow"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*TOKEN_FLOWS.columns)
    )


def stream_token_flows(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the ``token_flows`` totals. Each batch rewrites only the affected daily partitions."""

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        if batch_span := get_column_span(batch, "changed_at"):
            new_flows = token_flows(
                _register_new_changes(change, CHANGES_IN_FLOWS, batch, batch_span)
            )
            partitions = change.partitions(TOKEN_FLOWS, new_flows)
            agg_exprs = [
                F.sum(name).alias(name)
                for name in TOKEN_FLOWS.columns
                if name not in TOKEN_FLOWS.key
            ]
            merged = (
                union_by_name(change.read(TOKEN_FLOWS, partitions), new_flows)
                .groupBy(*TOKEN_FLOWS.key)
                .agg(*agg_exprs)
            )
            change.replace(TOKEN_FLOWS, merged, partitions)

    inserts = changes.filter("op = 'INSERT'").select(
        "seq", "op", "changed_at", "new_row"
    )
    return start_stream(inserts, warehouse, "token_flows", process_batch, every)


def stream_edit_sessions(
    warehouse: Warehouse,
    changes: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each actor's changes. Consecutive changes at most ``gap`` apart share a session.

    Spark's session windows emit a session only once a watermark has closed it. This stream also
    stores open sessions, and a late change may extend a session or merge two.
    """

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        if batch_span := get_column_span(batch, "changed_at"):
            new_changes = _register_new_changes(
                change, CHANGES_IN_SESSIONS, batch, batch_span
            )
            edits = new_changes.withColumns(
                {"started_at": F.col("changed_at"), "ended_at": F.col("changed_at")}
            )
            candidates = change.read(EDIT_SESSIONS, Span(first=batch_span.first - gap))
            stored = semi_join(
                candidates.filter(
                    F.col("started_at") <= instant(batch_span.last + gap)
                ),
                edits,
                ["actor_id"],
            )
            merged = materialize(_merge_sessions(stored, edits, gap))
            partitions = change.partitions(EDIT_SESSIONS, union_by_name(stored, merged))
            change.upsert(EDIT_SESSIONS, merged, F.col("is_absorbed"), partitions)

    flagged_changes = changes.filter("actor_id is not null").selectExpr(
        "seq",
        "actor_id",
        "changed_at",
        *(
            f"if({condition}, 1, 0) as {name}"
            for name, condition in _SESSION_COUNTS.items()
        ),
    )
    return start_stream(
        flagged_changes, warehouse, "edit_sessions", process_batch, every
    )


def _register_new_changes(
    change: Transaction, dedup_table: Table, batch: DataFrame, batch_span: Span
) -> DataFrame:
    """Append the batch's previously unseen changes to ``dedup_table`` and return them."""
    new_changes = materialize(
        filter_new_changes(change, dedup_table, batch, batch_span)
    )
    change.append(dedup_table, new_changes, batch_span)
    return new_changes


def _merge_sessions(stored: DataFrame, edits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge new edits with stored sessions. Stored sessions merged into another are flagged ``is_absorbed``.

    Edits in the same time bucket of length ``gap`` always share a session. They are pre-aggregated, so each
    actor's window has one row per bucket, regardless of how many changes the actor makes.
    """

    def build_agg_exprs() -> dict[str, Column]:
        return {
            "ended_at": F.max("ended_at"),
            **{name: F.sum(name) for name in _SESSION_COUNTS},
        }

    partial_sessions = edits.groupBy(
        "actor_id", period_index("started_at", gap).alias("period")
    ).agg(
        F.min("started_at").alias("started_at"),
        *(expr.alias(name) for name, expr in build_agg_exprs().items()),
    )
    actor_window = Window.partitionBy("actor_id").orderBy("started_at", "period")
    session_cutoff = F.max("ended_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    session_window = Window.partitionBy("actor_id", "session_no")
    return (
        union_by_name(stored, partial_sessions)
        .withColumn(
            "is_absorbed", (F.col("started_at") <= session_cutoff).eqNullSafe(True)
        )
        .withColumn("session_no", F.count_if(~F.col("is_absorbed")).over(actor_window))
        .withColumns(
            {
                name: expr.over(session_window)
                for name, expr in build_agg_exprs().items()
            }
        )
        .filter("not is_absorbed or period is null")
    )
