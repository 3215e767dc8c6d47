"""Run the whole service as a single stream on a fixed schedule, regardless of when input arrives.

Uploads and payloads are queued in inbox tables. Due uploads are imported every 5 minutes and due payloads
are stored hourly. Portfolios are valued every 15 minutes and ranked every 30. If several ticks are due,
a batch runs them in one query plan, with the same result as running them sequentially.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import (
    EPOCH,
    HOUR,
    MICROSECOND,
    Ticks,
    from_micros,
    instant,
    to_micros,
    to_utc,
)
from ledgerloom.jobs.prices import append_prices, current_prices
from ledgerloom.jobs.refresh import VALUATION_INTERVAL, record_ticks
from ledgerloom.jobs.transactions import opening_ids, process_uploads, waiting_uploads
from ledgerloom.operators.frames import (
    materialize,
    get_column_span,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.holdings import get_movements
from ledgerloom.operators.valuation import revalue_as_stored
from ledgerloom.sources.price_payloads import parse_price_payloads
from ledgerloom.sources.upload_files import with_upload_ids
from ledgerloom.sources.warehouse import Transaction, Warehouse, conform_to_schema
from ledgerloom.streaming.sink import (
    create_heartbeat_stream,
    merge_streams,
    extract_stream_rows,
    start_stream,
    wall_clock,
)
from ledgerloom.tables import (
    HOLDINGS,
    PRICE_PAYLOADS,
    TICK_VALUES,
    UPLOAD_FILES,
    UPLOAD_MANIFEST,
    Table,
)

IMPORT_INTERVAL = timedelta(minutes=5)
PRICE_INTERVAL = HOUR

# Key in ``marks`` for the timestamp of the last processed tick.
_LAST_TICK_KEY = "served_until"


def stream_service(
    warehouse: Warehouse,
    uploads: DataFrame,
    payloads: DataFrame,
    start: datetime,
    every: str | None = None,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Run every tick from ``start`` up to the current ``clock`` time, even while both inputs are idle.

    ``uploads`` provides files by path or with inline ``content``. A snapshot of the latest values after each
    15-minute tick is stored in the ``tick_values`` table.
    """
    inbox = UPLOAD_FILES if "content" in uploads.columns else UPLOAD_MANIFEST

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        resume_from = (
            from_micros(txn.marks.setdefault(_LAST_TICK_KEY, to_micros(start) - 1))
            + MICROSECOND
        )
        now = to_utc(clock())
        import_ticks, price_ticks, valuation_ticks = (
            Ticks.endless(EPOCH, interval).between(resume_from, now)
            for interval in (IMPORT_INTERVAL, PRICE_INTERVAL, VALUATION_INTERVAL)
        )
        due_uploads = _dequeue_due_rows(
            txn,
            inbox,
            extract_stream_rows(batch, "upload"),
            "uploaded_at",
            import_ticks,
        )
        due_payloads = _dequeue_due_rows(
            txn,
            PRICE_PAYLOADS,
            extract_stream_rows(batch, "payload"),
            "fetched_at",
            price_ticks,
        )
        if import_ticks is None:
            return

        initial_stored_at = {"stored_at": instant(import_ticks.start)}
        amounts = [
            txn.read(HOLDINGS)
            .withColumnRenamed("total_amount", "signed_amount")
            .withColumns(initial_stored_at)
        ]
        prices = [current_prices(txn).withColumns(initial_stored_at)]
        files = waiting_uploads(txn, due_uploads)
        if not files.isEmpty():
            files = files.withColumn(
                "stored_at", _next_tick_time(import_ticks, "uploaded_at")
            )
            imported_rows = process_uploads(
                txn,
                files,
                Span(import_ticks.start, import_ticks.last),
                opening_ids(txn),
            )
            amounts.append(
                get_movements(imported_rows).withColumn(
                    "stored_at", F.col("created_at")
                )
            )
        if price_ticks and (
            fetched_span := get_column_span(due_payloads, "fetched_at")
        ):
            entries = materialize(
                parse_price_payloads(repartition_for_parallelism(due_payloads))
            )
            stored_at = _next_tick_time(price_ticks, "fetched_at")
            new_prices = append_prices(txn, entries, fetched_span, newest_per=stored_at)
            prices.append(new_prices.withColumn("stored_at", stored_at))
        if valuation_ticks:
            tick_values = record_ticks(
                txn,
                revalue_as_stored(
                    union_by_name(*amounts), union_by_name(*prices), valuation_ticks
                ),
                valuation_ticks,
            )
            txn.append(
                TICK_VALUES,
                tick_values,
                Span(valuation_ticks.start, valuation_ticks.last),
            )
        txn.marks[_LAST_TICK_KEY] = to_micros(import_ticks.last)

    inputs = merge_streams(
        upload=with_upload_ids(uploads),
        payload=payloads,
        beat=create_heartbeat_stream(warehouse.spark),
    )
    return start_stream(inputs, warehouse, "service", process_batch, every)


def _dequeue_due_rows(
    txn: Transaction,
    inbox: Table,
    new_rows: DataFrame,
    timestamp_col: str,
    ticks: Ticks | None,
) -> DataFrame | None:
    """Return the queued and new rows due by the last tick, or None if no tick is due. Queue the rest in ``inbox``."""
    if ticks is None:
        txn.append(inbox, new_rows)
        return None
    pending_rows = union_by_name(txn.read(inbox), conform_to_schema(inbox, new_rows))
    is_after_last_tick = (F.col(timestamp_col) > instant(ticks.last)).eqNullSafe(True)
    txn.replace(inbox, pending_rows.filter(is_after_last_tick))
    return pending_rows.filter(~is_after_last_tick)


def _next_tick_time(ticks: Ticks, timestamp_col: str) -> Column:
    return ticks.time_of(ticks.first_from(timestamp_col))
