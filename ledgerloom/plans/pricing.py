"""Queries for the token catalogue and price ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import market
from ledgerloom.jobs import prices as jobs
from ledgerloom.operators import prices
from ledgerloom.operators.frames import repartition_for_parallelism
from ledgerloom.plans.defaults import AS_OF, create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.sources.price_payloads import parse_price_payloads, refused_payloads
from ledgerloom.tables import PRICE_PAYLOADS, TOKEN_LISTINGS, TOKEN_PRICES, TOKENS


def seed_tokens(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Seed the token catalogue from the listings and return the updated catalogue."""
    warehouse = create_warehouse(spark, data_dir, TOKENS)
    jobs.seed_tokens(warehouse, read_table(spark, data_dir, TOKEN_LISTINGS), as_of)
    return warehouse.read(TOKENS).select(
        "symbol", "token_id", "name", "feed_id", "decimals", "is_active", "listing_no"
    )


def price_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed IDs to request in the next price fetch."""
    return prices.get_price_request_ids(read_table(spark, data_dir, TOKENS))


def parse_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid payloads and return each entry with its price or rejection reason."""
    payloads, tokens = read_tables(spark, data_dir, PRICE_PAYLOADS, TOKENS)
    entries = parse_price_payloads(repartition_for_parallelism(payloads.distinct()))
    return prices.validate_entries(entries, tokens).select(
        "payload_id", "feed_id", "fetched_at", "token_symbol", "price_usd", "verdict"
    )


def refused_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price service responses that are rejected entirely, with the reason for each."""
    return refused_payloads(
        parse_price_payloads(
            repartition_for_parallelism(read_table(spark, data_dir, PRICE_PAYLOADS))
        )
    )


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts among pending quotes or with the price history, including the retained price."""
    stored_prices, payloads, tokens = read_tables(
        spark, data_dir, TOKEN_PRICES, PRICE_PAYLOADS, TOKENS
    )
    quotes = prices.match_quotes(
        parse_price_payloads(repartition_for_parallelism(payloads)), tokens
    )
    return market.conflicting_quotes(stored_prices, quotes)


def ingest_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest prices from the pending payloads and return the full updated price history."""
    warehouse = create_warehouse(spark, data_dir, TOKENS, TOKEN_PRICES)
    jobs.ingest_price_payloads(warehouse, read_table(spark, data_dir, PRICE_PAYLOADS))
    return warehouse.read(TOKEN_PRICES).select(
        "token_symbol", "fetched_at", "price_usd", "source"
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored price for each token."""
    return prices.latest_prices(read_table(spark, data_dir, TOKEN_PRICES))
