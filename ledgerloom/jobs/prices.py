"""Ingest token listings and prices into the token catalogue and price history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import DAY, instant, to_utc
from ledgerloom.operators.catalogue import get_new_tokens, refused_listings
from ledgerloom.operators.frames import (
    semi_join,
    materialize,
    get_column_span,
    repartition_for_parallelism,
    union_by_name,
    filter_new_rows,
)
from ledgerloom.operators.prices import (
    match_quotes,
    get_price_upserts,
    get_latest_quotes,
)
from ledgerloom.sources.price_payloads import parse_price_payloads, refused_payloads
from ledgerloom.sources.warehouse import Transaction, Snapshot, Warehouse
from ledgerloom.tables import (
    CURRENT_PRICES,
    REFUSED_LISTINGS,
    REFUSED_PAYLOADS,
    TOKEN_PRICES,
    TOKENS,
    Table,
)


def seed_tokens(warehouse: Warehouse, listings: DataFrame, as_of: datetime) -> None:
    """Insert tokens whose symbol and feed ID are unused, and record listings without a symbol as rejected."""
    with warehouse.transaction() as txn:
        _append_rejected_records(txn, REFUSED_LISTINGS, refused_listings(listings))
        txn.append(TOKENS, get_new_tokens(txn.read(TOKENS), listings, as_of))


def ingest_price_payloads(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Ingest new prices from raw price service responses, and record the rejected payloads.

    Existing prices are never updated, so ingestion is idempotent.
    """
    with warehouse.transaction() as txn:
        entries = materialize(
            parse_price_payloads(repartition_for_parallelism(payloads))
        )
        if fetch_span := get_column_span(entries, "fetched_at"):
            append_prices(txn, entries, fetch_span)


def append_prices(
    txn: Transaction,
    entries: DataFrame,
    fetch_span: Span,
    supersede: bool = False,
    newest_per: Column | None = None,
) -> DataFrame:
    """Append and return the new prices from parsed payloads, reading only ``fetch_span`` of the history.

    With ``supersede``, a price with a lower payload ID overwrites one stored with a higher ID, which
    makes the history independent of arrival order. With ``newest_per`` (for example, the hour of a
    price), all new prices are stored but only the latest per token and period is returned.
    """
    _append_rejected_records(
        txn, REFUSED_PAYLOADS, refused_payloads(entries), fetch_span
    )
    upserts = materialize(
        get_price_upserts(
            txn.read(TOKEN_PRICES, fetch_span), match_quotes(entries, txn.read(TOKENS))
        )
    )
    inserts = upserts.filter("not is_correction")
    if supersede:
        txn.upsert(TOKEN_PRICES, materialize(upserts.filter("is_correction")))
    txn.append(TOKEN_PRICES, inserts, fetch_span)
    upserts = (upserts if supersede else inserts).drop("is_correction")
    if newest_per is not None:
        upserts = materialize(get_latest_quotes(upserts, newest_per))
    if txn.has(CURRENT_PRICES) and not upserts.isEmpty():
        txn.replace(
            CURRENT_PRICES,
            get_latest_quotes(union_by_name(txn.read(CURRENT_PRICES), upserts)),
        )
    return upserts


def current_prices(txn: Transaction) -> DataFrame:
    """Return each token's latest price. The table is built once from history, then updated by ``append_prices``."""
    if not txn.has(CURRENT_PRICES):
        txn.replace(CURRENT_PRICES, get_latest_quotes(txn.read(TOKEN_PRICES)))
    return txn.read(CURRENT_PRICES)


def read_as_of_candidates(
    snapshot: Snapshot, history: Table, latest: DataFrame, key: str, cutoff: datetime
) -> DataFrame:
    """Return candidate rows for an as-of lookup at ``cutoff``, given each key's ``latest`` row at some later time.

    Reads the day before the cutoff. Older partitions are scanned only for keys with no rows in that window.
    """
    is_after_cutoff = F.col(history.partitioned_by) > instant(cutoff)
    recent = snapshot.read(history, Span(to_utc(cutoff) - DAY, cutoff))
    candidates = union_by_name(latest.filter(~is_after_cutoff), recent)
    unmatched = materialize(
        latest.filter(is_after_cutoff).join(recent, key, "left_anti")
    )
    if unmatched.isEmpty():
        return candidates
    return union_by_name(
        candidates,
        semi_join(
            snapshot.read(history, Span(last=to_utc(cutoff) - DAY)), unmatched, [key]
        ),
    )


def _append_rejected_records(
    txn: Transaction, table: Table, rejected: DataFrame, span: Span | None = None
) -> None:
    txn.append(table, filter_new_rows(rejected, txn.read(table, span), table.key), span)
