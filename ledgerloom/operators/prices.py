"""Prices: price service requests, response validation and point-in-time lookups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName
from ledgerloom.functions.times import Ticks, instant
from ledgerloom.operators.frames import first_per_key, prepare_lookup_side
from ledgerloom.operators.ticks import get_latest_by_tick
from ledgerloom.operators.timeline import as_of_lookup
from ledgerloom.tables import TOKEN_PRICES


def get_priceable_tokens(tokens: DataFrame) -> DataFrame:
    """Return the active tokens that have a price feed id."""
    return tokens.filter("is_active and feed_id is not null").selectExpr(
        "symbol as token_symbol", "feed_id"
    )


def get_price_request_ids(tokens: DataFrame) -> DataFrame:
    """Return the comma-separated feed ids for the next fetch, or no rows if there are none."""
    ids = F.sort_array(F.collect_set("feed_id"))
    request = get_priceable_tokens(tokens).agg(
        F.array_join(ids, ",").alias("ids"),
        F.size(ids).cast("bigint").alias("id_count"),
    )
    return request.filter("id_count > 0")


def validate_entries(entries: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join parsed payload entries to their tokens and add a ``verdict``: OK or the rejection reason."""
    catalogue = tokens.select(
        "feed_id", F.col("symbol").alias("token_symbol"), "is_active"
    )
    status = (
        F.when(F.col("token_symbol").isNull(), "UNKNOWN_ID")
        .when(~F.col("is_active"), "INACTIVE")
        .when(F.col("price_usd").isNull(), "NO_PRICE")
        .otherwise("OK")
    )
    return (
        entries.filter("feed_id is not null")
        .join(catalogue, "feed_id", "left")
        .withColumn("verdict", status)
    )


def match_quotes(entries: DataFrame, tokens: DataFrame) -> DataFrame:
    """Extract active tokens' quotes from parsed payloads, including zero and negative prices. Supports streaming."""
    quotes = entries.filter("price_usd is not null").join(
        get_priceable_tokens(tokens), "feed_id"
    )
    return quotes.select(*TOKEN_PRICES.columns)


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep one quote per token and timestamp, preferring a null ``payload_id``, then the lowest one."""
    return first_per_key(
        quotes, ["fetched_at", "token_symbol"], [F.asc_nulls_first("payload_id")]
    )


def get_price_upserts(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the deduplicated quotes that are new to ``prices`` or replace a price with a higher payload id.

    ``is_correction`` marks the replacements.
    """
    existing = prices.selectExpr(
        *TOKEN_PRICES.key, "payload_id as stored_from", "true as is_correction"
    )
    return (
        deduplicate_quotes(quotes)
        .join(existing, TOKEN_PRICES.key, "left")
        .filter("is_correction is null or payload_id < stored_from")
        .selectExpr(*TOKEN_PRICES.columns, "is_correction is not null as is_correction")
    )


def get_latest_quotes(quotes: DataFrame, *group_cols: Column) -> DataFrame:
    """Return each token's latest quote with all its columns, optionally also grouped by ``group_cols``.

    Ties are broken as in ``deduplicate_quotes``. Supports streaming.
    """
    sort_key = F.struct(-F.unix_micros("fetched_at"), "payload_id")
    latest = F.min_by(
        F.struct("price_usd", "source", "fetched_at", "payload_id"), sort_key
    )
    return (
        quotes.groupBy("token_symbol", *group_cols)
        .agg(latest.alias("newest"))
        .select("token_symbol", "newest.*")
    )


def latest_prices(prices: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each token's latest price regardless of age, fetched at or before ``as_of`` if given."""
    if as_of is not None:
        prices = prices.filter(F.col("fetched_at") <= instant(as_of))
    return prices.groupBy("token_symbol").agg(
        F.max_by("price_usd", "fetched_at").alias("price_usd"),
        F.max("fetched_at").alias("fetched_at"),
    )


def with_latest_price(
    df: DataFrame, prices: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Add the latest ``price_usd`` and ``fetched_at`` for each row's token; unpriced rows get nulls."""
    return df.join(
        prepare_lookup_side(latest_prices(prices, as_of)), "token_symbol", "left"
    )


def with_prices_at(
    df: DataFrame, prices: DataFrame, **timestamps: datetime
) -> DataFrame:
    """Add one as-of price column per named timestamp, using a single scan of the prices."""
    fetched_at = F.col("fetched_at")
    price_cols = [
        F.max_by("price_usd", F.when(fetched_at <= instant(as_of), fetched_at)).alias(
            name
        )
        for name, as_of in timestamps.items()
    ]
    return df.join(
        prepare_lookup_side(prices.groupBy("token_symbol").agg(*price_cols)),
        "token_symbol",
        "left",
    )


def with_price_as_of(
    df: DataFrame,
    prices: DataFrame,
    time_col: ColumnOrName = "occurred_at",
    id_col: str = "tx_id",
) -> DataFrame:
    """Add ``price_usd`` and ``fetched_at`` with an as-of join on each row's timestamp."""
    series = prices.select("token_symbol", "price_usd", "fetched_at")
    return as_of_lookup(df, series, ["token_symbol"], time_col, "fetched_at", id_col)


def get_prices_by_tick(prices: DataFrame, ticks: Ticks) -> DataFrame:
    """Return each token's latest price as of each tick."""
    return get_latest_by_tick(prices, "token_symbol", "price_usd", "fetched_at", ticks)


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Keep only positive prices, for which returns can be computed."""
    return prices.filter("price_usd > 0")
