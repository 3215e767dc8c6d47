"""Queries for balances, statements, cost basis, taxes and transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import balances, lots, tax, transfers
from ledgerloom.functions.times import month_ends
from ledgerloom.jobs.reports import write_monthly_statements
from ledgerloom.plans.defaults import FIRST_DAY, LAST_DAY, create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import LEDGER, MONTHLY_STATEMENTS, TOKEN_PRICES


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance after each transaction."""
    return balances.running_balances(read_table(spark, data_dir, LEDGER))


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which a balance was negative."""
    return balances.overdraft_episodes(read_table(spark, data_dir, LEDGER))


def monthly_statements(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write and return one statement per holding and month."""
    warehouse = create_warehouse(spark, data_dir, LEDGER, TOKEN_PRICES)
    write_monthly_statements(warehouse, first_day, last_day)
    return warehouse.read(MONTHLY_STATEMENTS)


def late_entry_restatements(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the month-end holdings restated by late-arriving transactions."""
    return balances.late_entry_restatements(
        read_table(spark, data_dir, LEDGER), month_ends(first_day, last_day)
    )


def staked_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's staked balance per token."""
    return balances.staked_balances(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def suspected_double_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate transactions introduced by a later upload."""
    return balances.suspected_double_imports(read_table(spark, data_dir, LEDGER))


def price_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and USD value of each transaction as of its event time."""
    return lots.price_transactions(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realized gain of each outflow using FIFO lot matching."""
    return lots.fifo_realized_gains(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def open_lot_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open lots with their unrealized gains."""
    return lots.open_lot_gains(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's moving average cost basis."""
    return lots.average_cost_basis(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def tax_year_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's disposals, income and loss carryforward per tax year."""
    return tax.tax_year_reports(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def wash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales at a loss where the user repurchased the same token within the next 30 days."""
    return tax.wash_sales(*read_tables(spark, data_dir, LEDGER, TOKEN_PRICES))


def match_internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing transfers to their corresponding incoming transfers."""
    return transfers.match_internal_transfers(read_table(spark, data_dir, LEDGER))


def transfer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the transfer graph, whose accounts may share an owner."""
    return transfers.transfer_clusters(match_internal_transfers(spark, data_dir))
