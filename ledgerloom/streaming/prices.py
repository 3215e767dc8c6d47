"""Streams over price service payloads: current prices, alerts, and live valuation of incoming requests.

A watermark would drop late quotes. These streams instead append quotes to time-partitioned
tables and recompute the time range that a late quote affects.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.analytics.market import price_jumps
from ledgerloom.functions.decimals import usd_value
from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import HOUR, MICROSECOND, from_micros, to_micros
from ledgerloom.jobs.prices import current_prices, read_as_of_candidates
from ledgerloom.operators.frames import (
    materialize,
    get_column_span,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.prices import (
    match_quotes,
    get_latest_quotes,
    filter_positive_prices,
    deduplicate_quotes,
    with_price_as_of,
)
from ledgerloom.sources.price_payloads import parse_price_payloads
from ledgerloom.sources.warehouse import Transaction, Warehouse
from ledgerloom.streaming.sink import merge_streams, extract_stream_rows, start_stream
from ledgerloom.tables import (
    CURRENT_PRICES,
    LAST_POSITIVE_QUOTES,
    LIVE_QUOTES,
    POSITIVE_QUOTES,
    PRICE_ALERTS,
    PRICED_REQUESTS,
    TOKENS,
)

# Key in ``marks`` for the timestamp of the latest quote checked for alerts.
_ALERTED_UNTIL = "alerted_until"


def parse_payload_stream(payloads: DataFrame) -> DataFrame:
    """Parse a stream of payloads. The token catalogue is joined later, per batch, so new tokens apply immediately."""
    return parse_price_payloads(repartition_for_parallelism(payloads))


def update_current_prices(change: Transaction, entries: DataFrame) -> None:
    """Merge a batch's quotes into the current prices, keeping the latest quote per token."""
    quotes = match_quotes(entries, change.read(TOKENS))
    change.replace(
        CURRENT_PRICES,
        get_latest_quotes(union_by_name(change.read(CURRENT_PRICES), quotes)),
    )


def stream_latest_prices(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each token's current price. An out-of-order quote never overwrites a newer one."""
    with warehouse.transaction() as change:
        current_prices(change)
    return start_stream(
        parse_payload_stream(payloads),
        warehouse,
        "latest_prices",
        update_current_prices,
        every,
    )


def stream_price_alerts(
    warehouse: Warehouse,
    payloads: DataFrame,
    threshold: Decimal = Decimal("0.1"),
    every: str | None = None,
) -> StreamingQuery:
    """Record an alert for each quote that differs from its token's previous quote by more than ``threshold``.

    An in-order batch needs only each token's latest quote. A late quote is evaluated in event-time
    order, which may raise new alerts and retract existing ones.
    """

    def process_batch(change: Transaction, entries: DataFrame) -> None:
        fetched_span = get_column_span(entries, "fetched_at")
        if fetched_span is None:
            return
        previous_quotes = change.read(LAST_POSITIVE_QUOTES)
        quotes = filter_positive_prices(match_quotes(entries, change.read(TOKENS)))
        change.replace(
            LAST_POSITIVE_QUOTES,
            get_latest_quotes(union_by_name(previous_quotes, quotes)),
        )
        alerted_until = from_micros(change.marks.get(_ALERTED_UNTIL, -1))
        affected_span = Span(fetched_span.first, max(fetched_span.last, alerted_until))
        if fetched_span.first <= alerted_until:
            as_of = fetched_span.first - MICROSECOND
            previous_quotes = get_latest_quotes(
                read_as_of_candidates(
                    change, POSITIVE_QUOTES, previous_quotes, "token_symbol", as_of
                )
            )
        affected_quotes = deduplicate_quotes(
            union_by_name(change.read(POSITIVE_QUOTES, affected_span), quotes)
        )
        change.append(POSITIVE_QUOTES, quotes, fetched_span)
        change.replace_span(
            PRICE_ALERTS,
            price_jumps(
                materialize(union_by_name(previous_quotes, affected_quotes)), threshold
            ),
            affected_span,
        )
        change.marks[_ALERTED_UNTIL] = to_micros(affected_span.last)

    return start_stream(
        parse_payload_stream(payloads), warehouse, "price_alerts", process_batch, every
    )


def stream_priced_inserts(
    warehouse: Warehouse,
    requests: DataFrame,
    payloads: DataFrame,
    max_age: timedelta = HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Price each request with its token's latest quote as of ``received_at``, if no older than ``max_age``.

    A request is priced on arrival and repriced whenever a quote arrives that may apply to it.
    """
    request_columns = ["request_no", "token_symbol", "amount", "received_at"]

    def process_batch(change: Transaction, batch: DataFrame) -> None:
        pending_requests = extract_stream_rows(batch, "request")
        entries = extract_stream_rows(batch, "entry")
        if fetched_span := get_column_span(entries, "fetched_at"):
            change.append(
                LIVE_QUOTES, match_quotes(entries, change.read(TOKENS)), fetched_span
            )
            affected_requests = change.read(
                PRICED_REQUESTS, Span(fetched_span.first, fetched_span.last + max_age)
            )
            pending_requests = union_by_name(
                pending_requests, affected_requests.select(*request_columns)
            )
        pending_requests = materialize(pending_requests.distinct())
        if received_span := get_column_span(pending_requests, "received_at"):
            quotes = deduplicate_quotes(
                change.read(
                    LIVE_QUOTES, Span(received_span.first - max_age, received_span.last)
                )
            )
            change.upsert(
                PRICED_REQUESTS,
                materialize(
                    enrich_requests_with_prices(
                        pending_requests, materialize(quotes), max_age
                    )
                ),
            )

    inputs = merge_streams(
        request=requests.select(*request_columns), entry=parse_payload_stream(payloads)
    )
    return start_stream(inputs, warehouse, "priced_inserts", process_batch, every)


def enrich_requests_with_prices(
    requests: DataFrame, quotes: DataFrame, max_age: timedelta
) -> DataFrame:
    """Add ``price_usd``, ``quoted_at`` and ``value_usd``, which are null if there is no quote within ``max_age``."""
    is_fresh = F.col("fetched_at") >= F.col("received_at") - F.lit(max_age)
    return (
        with_price_as_of(requests, quotes, "received_at", "request_no")
        .select(
            *requests.columns,
            F.when(is_fresh, F.col("price_usd")).alias("price_usd"),
            F.when(is_fresh, F.col("fetched_at")).alias("quoted_at"),
        )
        .withColumn("value_usd", usd_value("amount", "price_usd"))
    )
