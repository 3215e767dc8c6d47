"""Streams that keep portfolio values and leaderboards up to date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.times import Ticks
from ledgerloom.jobs.changes import maintain_holdings
from ledgerloom.jobs.prices import append_prices, current_prices
from ledgerloom.jobs.refresh import find_late_prices, run_due_ticks
from ledgerloom.operators.frames import (
    semi_join,
    materialize,
    get_column_span,
    union_by_name,
)
from ledgerloom.operators.holdings import compute_holding_deltas, prune_change_fields
from ledgerloom.operators.valuation import portfolio_values
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.prices import parse_payload_stream, update_current_prices
from ledgerloom.streaming.sink import (
    create_heartbeat_stream,
    merge_streams,
    extract_stream_rows,
    start_stream,
    wall_clock,
)
from ledgerloom.tables import CURRENT_PRICES, HOLDINGS, LIVE_VALUES, VALUED_PRICES


def stream_scheduled_refresh(
    warehouse: Warehouse,
    payloads: DataFrame,
    schedule: Ticks,
    every: str | None = None,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Store prices as they arrive, and run each tick of ``schedule`` once it is due according to ``clock``.

    Ticks run even if no payload has arrived. Late payloads are applied by event time: if one changes a past
    tick's price, the token's current holders are revalued from that tick onward.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        entries = extract_stream_rows(batch, "entry")
        late_prices = None
        if fetched_span := get_column_span(entries, "fetched_at"):
            late_prices = find_late_prices(
                txn,
                append_prices(txn, entries, fetched_span, supersede=True),
                fetched_span,
                schedule,
            )
        run_due_ticks(warehouse, schedule, clock(), late_prices)

    inputs = merge_streams(
        entry=parse_payload_stream(payloads),
        beat=create_heartbeat_stream(warehouse.spark),
    )
    return start_stream(inputs, warehouse, "scheduled_refresh", process_batch, every)


def stream_portfolio_values(
    warehouse: Warehouse,
    changes: DataFrame,
    payloads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update portfolio values as transactions and prices change.

    Each batch revalues only the users affected by its changes and the holders of tokens whose price
    has changed since the last valuation.
    """
    with warehouse.transaction() as txn:
        if not txn.has(LIVE_VALUES):
            txn.replace(
                LIVE_VALUES, portfolio_values(txn.read(HOLDINGS), current_prices(txn))
            )
            txn.replace(VALUED_PRICES, current_prices(txn))

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_changes = extract_stream_rows(batch, "change")
        update_current_prices(txn, extract_stream_rows(batch, "entry"))
        maintain_holdings(warehouse, batch_changes)

        holdings = txn.read(HOLDINGS)
        prices = txn.read(CURRENT_PRICES)
        changed_prices = prices.join(
            txn.read(VALUED_PRICES), ["token_symbol", "price_usd"], "left_anti"
        )
        holders = semi_join(holdings, changed_prices, ["token_symbol"])
        affected_users = materialize(
            union_by_name(
                holders.select("user_id"),
                compute_holding_deltas(batch_changes).select("user_id"),
            ).distinct()
        )
        values = affected_users.join(
            portfolio_values(
                holdings.join(affected_users, "user_id", "left_semi"), prices
            ),
            "user_id",
            "left",
        )
        txn.upsert(
            LIVE_VALUES,
            materialize(
                values.withColumn("total_value_usd", coalesce_zero("total_value_usd"))
            ),
        )
        txn.replace(VALUED_PRICES, prices)

    inputs = merge_streams(
        change=prune_change_fields(changes), entry=parse_payload_stream(payloads)
    )
    return start_stream(inputs, warehouse, "portfolio_values", process_batch, every)
