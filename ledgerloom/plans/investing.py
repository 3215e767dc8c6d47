"""Portfolio performance and risk metrics."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import performance, risk
from ledgerloom.functions.times import DAY
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.plans.defaults import AS_OF, LAST_DAY, LAST_MONTH_START, PERIOD_START
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import LEDGER, TOKEN_PRICES, VALUE_HISTORY


def value_change_attribution(
    spark: SparkSession,
    data_dir: str,
    start: datetime = LAST_MONTH_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Decompose each portfolio's value change over a period into price and flow effects."""
    return performance.value_change_attribution(
        *read_tables(spark, data_dir, LEDGER, TOKEN_PRICES), start, end
    )


def time_weighted_returns(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Compute each user's time-weighted growth over a period, excluding the effect of deposits and withdrawals."""
    return performance.time_weighted_returns(
        *read_tables(spark, data_dir, LEDGER, TOKEN_PRICES), start, end
    )


def money_weighted_returns(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Compute each user's internal rate of return over a period, accounting for cash flow timing and size."""
    return performance.money_weighted_returns(
        *read_tables(spark, data_dir, LEDGER, TOKEN_PRICES), start, end
    )


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's maximum peak-to-trough drawdown."""
    return performance.max_drawdowns(read_table(spark, data_dir, VALUE_HISTORY))


def portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's concentration (Herfindahl index) and largest position."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return risk.portfolio_concentration(compute_holdings(ledger), prices)


def stale_price_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find portfolios whose valuation depends on prices that are missing or more than a day old."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return risk.stale_price_exposure(compute_holdings(ledger), prices, as_of - DAY)


def portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk and expected shortfall."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return risk.portfolio_value_at_risk(compute_holdings(ledger), prices, last_day)
