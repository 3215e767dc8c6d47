"""Reports on token price history."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import market
from ledgerloom.functions.times import HOUR
from ledgerloom.plans.defaults import AS_OF, FIRST_DAY, LAST_DAY, PERIOD_START
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import TOKEN_PRICES, TOKENS


def daily_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices per token."""
    return market.daily_price_candles(read_table(spark, data_dir, TOKEN_PRICES))


def hourly_price_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Resample prices to an hourly series per token, forward-filling the last known price."""
    return market.hourly_price_grid(
        read_table(spark, data_dir, TOKEN_PRICES), start, end
    )


def price_feed_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = AS_OF - 12 * HOUR,
) -> DataFrame:
    """Find gaps in hourly price coverage for active tokens that have a price feed."""
    return market.price_feed_gaps(
        *read_tables(spark, data_dir, TOKENS, TOKEN_PRICES), start, end
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that are non-positive or outliers relative to the token's recent median."""
    return market.price_spikes(read_table(spark, data_dir, TOKEN_PRICES))


def rolling_volatility(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the 30-day rolling average price and volatility for each token and day."""
    return market.rolling_volatility(
        read_table(spark, data_dir, TOKEN_PRICES), first_day, last_day
    )


def token_correlations(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute pairwise correlations of daily token returns."""
    return market.token_correlations(
        read_table(spark, data_dir, TOKEN_PRICES), first_day, last_day
    )
