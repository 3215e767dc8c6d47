"""Replay recorded feeds through the streaming jobs and return their output tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import HOUR, MICROSECOND, Ticks
from ledgerloom.jobs.refresh import VALUATION_INTERVAL
from ledgerloom.operators.frames import prepare_lookup_side
from ledgerloom.plans.defaults import AS_OF, create_warehouse
from ledgerloom.session import new_scratch_path
from ledgerloom.sources.feeds import read_feed, replay
from ledgerloom.sources.parquet import read_table
from ledgerloom.streaming import activity, ledger, prices, service, values
from ledgerloom.tables import (
    APP_USERS,
    CURRENT_PRICES,
    DIRECT_INSERTS,
    EDIT_SESSIONS,
    HOLDINGS,
    LATEST_VALUES,
    LEADERBOARD_SNAPSHOTS,
    LEDGER,
    LEDGER_CHANGES,
    LIVE_VALUES,
    PRICE_ALERTS,
    PRICE_PAYLOADS,
    PRICED_REQUESTS,
    TICK_VALUES,
    TOKEN_FLOWS,
    TOKEN_PRICES,
    TOKENS,
    UPLOAD_FILES,
    UPLOADS,
    VALUE_HISTORY,
    Table,
)


def stream_csv_imports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each upload's report with the total number of rows inserted for its owner."""
    warehouse = create_warehouse(spark, data_dir, LEDGER, HOLDINGS, TOKENS, APP_USERS)
    ledger.stream_csv_imports(
        warehouse, _replay_table(spark, data_dir, UPLOAD_FILES), clock=lambda: as_of
    ).awaitTermination()
    uploads = warehouse.read(UPLOADS)
    owner_totals = uploads.groupBy("user_id").agg(
        F.sum("inserted_rows").alias("owner_inserted_rows")
    )
    return uploads.join(prepare_lookup_side(owner_totals), "user_id").select(
        "upload_id",
        "user_id",
        "status",
        "total_rows",
        "processed_rows",
        "invalid_rows",
        "owner_inserted_rows",
    )


def stream_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final state of every holding affected by the change feed."""
    warehouse = create_warehouse(spark, data_dir, HOLDINGS)
    ledger.stream_holdings(
        warehouse, _replay_table(spark, data_dir, LEDGER_CHANGES)
    ).awaitTermination()
    return ledger.get_changed_holdings(warehouse)


def stream_ledger_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger mirror after applying the entire change feed."""
    warehouse = create_warehouse(spark, data_dir, LEDGER)
    ledger.stream_ledger_mirror(
        warehouse, _replay_table(spark, data_dir, LEDGER_CHANGES)
    ).awaitTermination()
    return ledger.read_ledger_with_last_seq(warehouse).select(
        "tx_id",
        "user_id",
        "token_symbol",
        "tx_type",
        "amount",
        "occurred_at",
        "last_seq",
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current price of each token after processing all payloads."""
    warehouse = create_warehouse(spark, data_dir, TOKENS, TOKEN_PRICES)
    prices.stream_latest_prices(
        warehouse, _replay_table(spark, data_dir, PRICE_PAYLOADS)
    ).awaitTermination()
    return warehouse.read(CURRENT_PRICES).drop("payload_id")


def stream_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - 12 * HOUR + VALUATION_INTERVAL,
    end: datetime = AS_OF,
) -> DataFrame:
    """Revalue portfolios on a 15-minute schedule and return the half-hourly leaderboard snapshots."""
    warehouse = create_warehouse(
        spark, data_dir, TOKENS, TOKEN_PRICES, HOLDINGS, VALUE_HISTORY, LATEST_VALUES
    )
    schedule = Ticks(start, end, VALUATION_INTERVAL)
    payloads = _replay_table(spark, data_dir, PRICE_PAYLOADS)
    values.stream_scheduled_refresh(
        warehouse, payloads, schedule, clock=lambda: end
    ).awaitTermination()
    return warehouse.read(LEADERBOARD_SNAPSHOTS)


def run_service_schedule(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - 12 * HOUR + service.IMPORT_INTERVAL,
    end: datetime = AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Run the service on incremental input; return each user's imports, value, gain and rank per 15-minute tick."""
    seed_tables = (
        HOLDINGS,
        TOKENS,
        APP_USERS,
        TOKEN_PRICES,
        VALUE_HISTORY,
        LATEST_VALUES,
    )
    warehouse = create_warehouse(spark, data_dir, *seed_tables)
    feeds_root = new_scratch_path(spark, "feeds")

    def stage_feed(table: Table, arrival_col: str, span: Span) -> DataFrame:
        feed_dir = f"{feeds_root}/{table.name}"
        read_table(spark, data_dir, table).filter(
            span.contains(arrival_col)
        ).write.parquet(feed_dir, mode="append")
        return read_feed(spark, feed_dir, table)

    batch_start = None
    for now in (
        start + (end - start) * batch_no / batches for batch_no in range(1, batches + 1)
    ):
        span, batch_start = Span(batch_start, now), now + MICROSECOND
        inputs = stage_feed(UPLOAD_FILES, "uploaded_at", span), stage_feed(
            PRICE_PAYLOADS, "fetched_at", span
        )
        service.stream_service(
            warehouse, *inputs, start, clock=lambda now=now: now
        ).awaitTermination()

    valuation_ticks = Ticks.endless(start, VALUATION_INTERVAL)
    import_counts = (
        warehouse.read(UPLOADS)
        .groupBy(
            valuation_ticks.time_of(valuation_ticks.first_from("completed_at")).alias(
                "tick_at"
            ),
            "user_id",
        )
        .agg(F.sum("inserted_rows").alias("inserted_rows"))
    )
    ranks = warehouse.read(LEADERBOARD_SNAPSHOTS).selectExpr(
        "snapshot_at as tick_at", "user_id", "rank"
    )
    running_total = coalesce_zero(
        F.sum("inserted_rows").over(Window.partitionBy("user_id").orderBy("tick_at"))
    )
    return (
        warehouse.read(TICK_VALUES)
        .join(import_counts, TICK_VALUES.key, "left")
        .join(ranks, TICK_VALUES.key, "left")
        .select(
            *TICK_VALUES.key,
            running_total.alias("imported_rows"),
            "total_value_usd",
            "pct_gain_24h",
            "rank",
        )
    )


def stream_portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portfolio's live value after processing all ledger changes and price payloads."""
    warehouse = create_warehouse(spark, data_dir, TOKENS, TOKEN_PRICES, HOLDINGS)
    changes = _replay_table(spark, data_dir, LEDGER_CHANGES)
    payloads = _replay_table(spark, data_dir, PRICE_PAYLOADS)
    values.stream_portfolio_values(warehouse, changes, payloads).awaitTermination()
    return warehouse.read(LIVE_VALUES)


def stream_priced_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction request enriched with its live price and value."""
    warehouse = create_warehouse(spark, data_dir, TOKENS)
    requests = _replay_table(spark, data_dir, DIRECT_INSERTS)
    payloads = _replay_table(spark, data_dir, PRICE_PAYLOADS)
    prices.stream_priced_inserts(warehouse, requests, payloads).awaitTermination()
    return warehouse.read(PRICED_REQUESTS).select(
        "request_no", "price_usd", "quoted_at", "value_usd"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price changes of more than 10% between consecutive quotes for a token."""
    warehouse = create_warehouse(spark, data_dir, TOKENS)
    prices.stream_price_alerts(
        warehouse, _replay_table(spark, data_dir, PRICE_PAYLOADS)
    ).awaitTermination()
    return warehouse.read(PRICE_ALERTS)


def stream_token_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's inflow and outflow over one-hour sliding windows."""
    warehouse = create_warehouse(spark, data_dir)
    activity.stream_token_flows(
        warehouse, _replay_table(spark, data_dir, LEDGER_CHANGES)
    ).awaitTermination()
    return warehouse.read(TOKEN_FLOWS)


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ledger changes by actor and return the sessions."""
    warehouse = create_warehouse(spark, data_dir)
    activity.stream_edit_sessions(
        warehouse, _replay_table(spark, data_dir, LEDGER_CHANGES)
    ).awaitTermination()
    return warehouse.read(EDIT_SESSIONS)


def _replay_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return replay(read_table(spark, data_dir, table), table)
