"""Streams that maintain the ledger, the holdings and the audit log using the same logic as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.spans import Span
from ledgerloom.jobs.changes import log_changes, maintain_holdings, merge_into_ledger
from ledgerloom.jobs.transactions import opening_ids, process_uploads, waiting_uploads
from ledgerloom.operators.frames import get_column_span
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import start_stream, wall_clock
from ledgerloom.tables import (
    HOLDINGS,
    LAST_HOLDING_CHANGES,
    LAST_TRANSACTION_CHANGES,
    LEDGER,
    POSITION,
)


def stream_csv_imports(
    warehouse: Warehouse,
    announcements: DataFrame,
    every: str | None = None,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Import CSV files from a stream of upload notifications, each with a path or inline content.

    Files are validated against the ledger as of the stream's first run, so their reports do not
    depend on arrival order. Deduplication uses the stored ledger rather than streaming state,
    so duplicates are detected no matter how far apart they arrive.
    """

    def process_batch(txn: Transaction, uploads: DataFrame) -> None:
        now = clock()
        process_uploads(
            txn,
            waiting_uploads(txn, uploads),
            Span(now, now),
            judge_by=opening_ids(txn),
        )

    return start_stream(announcements, warehouse, "csv_imports", process_batch, every)


def stream_holdings(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep the holdings and the audit log in sync with the change feed."""

    def process_batch(_: Transaction, batch: DataFrame) -> None:
        if batch_span := get_column_span(batch, "changed_at"):
            log_changes(warehouse, batch, batch_span)
            maintain_holdings(warehouse, batch, batch_span)

    return start_stream(changes, warehouse, "holdings", process_batch, every)


def get_changed_holdings(warehouse: Warehouse) -> DataFrame:
    """Return every holding affected by a change, with its ``last_seq`` and whether that change removed it."""
    snapshot = warehouse.version()
    holdings = snapshot.read(HOLDINGS).select(*POSITION, "total_amount")
    return (
        snapshot.read(LAST_HOLDING_CHANGES)
        .join(holdings, POSITION, "left")
        .select(
            *POSITION,
            coalesce_zero("total_amount").alias("total_amount"),
            "last_seq",
            F.col("total_amount").isNull().alias("removed"),
        )
    )


def stream_ledger_mirror(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge the change feed into the stored ledger, writing only the changed rows."""

    def process_batch(_: Transaction, batch: DataFrame) -> None:
        merge_into_ledger(warehouse, batch)

    return start_stream(changes, warehouse, "ledger_mirror", process_batch, every)


def read_ledger_with_last_seq(warehouse: Warehouse) -> DataFrame:
    """Read the ledger with the ``last_seq`` applied to each row, or null if no change has been applied."""
    snapshot = warehouse.version()
    return snapshot.read(LEDGER).join(
        snapshot.read(LAST_TRANSACTION_CHANGES), LEDGER.key, "left"
    )
