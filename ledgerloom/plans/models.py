"""Machine learning queries over the ledger."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.times import DAY
from ledgerloom.jobs.reports import write_segments
from ledgerloom.learning import dormancy, forecasts, neighbours, outliers, suggestions
from ledgerloom.learning.mixes import portfolio_allocations
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.plans.defaults import LAST_DAY, LAST_MONTH_START, create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import HOLDINGS, LEDGER, TOKEN_PRICES, TOKENS, USER_SEGMENTS


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours by portfolio allocation."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return neighbours.similar_portfolios(
        portfolio_allocations(compute_holdings(ledger), prices)
    )


def segment_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments, then store and return the assignments."""
    warehouse = create_warehouse(spark, data_dir, HOLDINGS, TOKEN_PRICES)
    write_segments(warehouse)
    return warehouse.read(USER_SEGMENTS)


def recommend_tokens(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_MONTH_START
) -> DataFrame:
    """Recommend five tokens per user and flag those the user later traded."""
    return suggestions.recommend_tokens(
        *read_tables(spark, data_dir, LEDGER, TOKENS), cutoff
    )


def predict_dormant_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_MONTH_START
) -> DataFrame:
    """Return each user's probability of having no transactions for four weeks, with the actual outcome."""
    return dormancy.predict_dormant_users(read_table(spark, data_dir, LEDGER), cutoff)


def forecast_token_activity(
    spark: SparkSession, data_dir: str, first_day: date = LAST_DAY - 7 * DAY
) -> DataFrame:
    """Forecast each token's daily transaction count for one week."""
    return forecasts.forecast_token_activity(
        read_table(spark, data_dir, LEDGER), first_day
    )


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's anomaly score relative to its user's typical activity, with the reason."""
    return outliers.score_unusual_transactions(
        *read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    )
