"""Queries for holdings, portfolio valuation, value history and exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import exports as export_jobs
from ledgerloom.jobs import refresh
from ledgerloom.operators import exports, holdings, valuation
from ledgerloom.operators.frames import materialize
from ledgerloom.plans.defaults import AS_OF, create_warehouse
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.tables import (
    APP_USERS,
    EXPORT_REQUESTS,
    HOLDINGS,
    LATEST_VALUES,
    LEDGER,
    TOKEN_PRICES,
    VALUE_HISTORY,
)


def compute_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return the net quantity per user and token."""
    return create_warehouse(spark, data_dir, HOLDINGS).read(HOLDINGS)


def value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USD value of each holding at its token's latest price."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return valuation.value_positions(holdings.compute_holdings(ledger), prices)


def portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's total USD value at the latest prices, without storing anything."""
    ledger, prices = read_tables(spark, data_dir, LEDGER, TOKEN_PRICES)
    return valuation.portfolio_values(holdings.compute_holdings(ledger), prices)


def baseline_values(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stored baseline value for each user's 24-hour gain at ``as_of``."""
    return valuation.baseline_values(read_table(spark, data_dir, VALUE_HISTORY), as_of)


def refresh_portfolio_values(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a valuation and return the latest values and gains."""
    return _run_valuation(spark, data_dir, as_of).read(LATEST_VALUES)


def append_value_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a valuation and return the value history with one row appended per holder."""
    return _run_valuation(spark, data_dir, as_of).read(VALUE_HISTORY)


def gain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour baseline, change and gain for every stored portfolio value."""
    return valuation.compute_gain_history(read_table(spark, data_dir, VALUE_HISTORY))


def compact_value_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Downsample the value history without changing any future baseline, and return the retained rows."""
    warehouse = create_warehouse(spark, data_dir, VALUE_HISTORY)
    refresh.compact_value_history(warehouse, as_of)
    return warehouse.read(VALUE_HISTORY).select(
        "user_id", "calculated_at", "total_value_usd"
    )


def export_holdings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valued holdings to a new directory as CSV, and return one CSV document per user."""
    positions = materialize(value_positions(spark, data_dir))
    export_jobs.write_positions_csv(
        positions, output_dir or new_scratch_path(spark, "holdings_csv")
    )
    return exports.export_csv(read_table(spark, data_dir, APP_USERS), positions)


def export_holdings_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valued holdings to a new directory as JSON, and return one JSON document per user."""
    positions = materialize(value_positions(spark, data_dir))
    export_jobs.write_positions_json(
        positions, output_dir or new_scratch_path(spark, "holdings_json")
    )
    return exports.export_json(read_table(spark, data_dir, APP_USERS), positions)


def pending_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pending export requests that the next run will process."""
    return exports.get_pending_exports(
        read_table(spark, data_dir, EXPORT_REQUESTS)
    ).select("request_id", "queue_position", "user_id", "export_format", "created_at")


def fulfil_export_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Process the entire export queue and return the updated requests table."""
    warehouse = create_warehouse(
        spark, data_dir, EXPORT_REQUESTS, HOLDINGS, TOKEN_PRICES
    )
    export_jobs.fulfil_export_requests(warehouse, as_of, limit=None)
    return warehouse.read(EXPORT_REQUESTS).drop("created_at")


def _run_valuation(spark: SparkSession, data_dir: str, as_of: datetime) -> Warehouse:
    warehouse = create_warehouse(
        spark, data_dir, HOLDINGS, TOKEN_PRICES, VALUE_HISTORY, LATEST_VALUES
    )
    refresh.refresh_portfolio_values(warehouse, as_of)
    return warehouse
