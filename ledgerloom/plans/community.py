"""Aggregate ownership and activity metrics across all users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import activity, ownership
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.plans.defaults import FIRST_DAY, LAST_DAY
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import APP_USERS, LEDGER, TOKEN_PRICES


def token_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total holdings and the Gini coefficient of ownership for each token."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return ownership.token_exposure(compute_holdings(ledger), prices)


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders of each token."""
    return ownership.top_holders(compute_holdings(read_table(spark, data_dir, LEDGER)))


def token_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of tokens that users hold together."""
    return ownership.token_baskets(
        compute_holdings(read_table(spark, data_dir, LEDGER))
    )


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts, user counts and USD volume by month, token and type, with subtotals."""
    return activity.volume_rollup(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly sign-up cohort by week."""
    return activity.cohort_retention(*read_tables(spark, data_dir, APP_USERS, LEDGER))


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each token."""
    return activity.approx_active_users(
        read_table(spark, data_dir, LEDGER), first_day, last_day
    )
