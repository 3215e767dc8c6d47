"""Current and historical user rankings, and rank changes over time."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analytics import rankings
from ledgerloom.functions.times import DAY, Ticks
from ledgerloom.jobs import refresh
from ledgerloom.operators import leaderboard
from ledgerloom.plans.defaults import AS_OF, PERIOD_START, create_warehouse
from ledgerloom.sources.parquet import read_table, read_tables
from ledgerloom.tables import (
    HOLDINGS,
    LATEST_VALUES,
    LEADERBOARD_SNAPSHOTS,
    LEDGER,
    PRICE_PAYLOADS,
    TOKEN_PRICES,
    TOKENS,
    VALUE_HISTORY,
)


def leaderboard_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank users by portfolio value at ``as_of`` and include each portfolio's 24-hour gain."""
    return leaderboard.leaderboard_as_of(
        *read_tables(spark, data_dir, LEDGER, TOKEN_PRICES), as_of
    )


def snapshot_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the latest portfolio values, store the ranking as a snapshot, and return it."""
    warehouse = create_warehouse(spark, data_dir, LATEST_VALUES)
    refresh.snapshot_leaderboard(warehouse, as_of)
    return warehouse.read(LEADERBOARD_SNAPSHOTS)


def run_refresh_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Ingest prices, revalue portfolios and snapshot at the same ``as_of``, then return the current leaderboard."""
    warehouse = create_warehouse(
        spark, data_dir, TOKENS, TOKEN_PRICES, HOLDINGS, VALUE_HISTORY, LATEST_VALUES
    )
    current_leaderboard = refresh.run_refresh_cycle(
        warehouse, read_table(spark, data_dir, PRICE_PAYLOADS), as_of
    )
    return current_leaderboard.select(
        "user_id", "rank", "total_value_usd", "pct_gain_24h", "snapshot_at"
    )


def backfill_snapshot_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START + DAY,
    end: datetime = AS_OF,
    step: timedelta = DAY,
) -> DataFrame:
    """Backfill and return snapshots of each holder's portfolio value, gain and rank at intervals of ``step``."""
    warehouse = create_warehouse(spark, data_dir, LEDGER, TOKEN_PRICES)
    refresh.backfill_snapshot_series(warehouse, Ticks(start, end, step))
    return warehouse.read(LEADERBOARD_SNAPSHOTS).selectExpr(
        "snapshot_at as tick_at", "user_id", "total_value_usd", "pct_gain_24h", "rank"
    )


def rank_movers(
    spark: SparkSession, data_dir: str, compared_to: datetime = AS_OF - 7 * DAY
) -> DataFrame:
    """Compute each user's rank change since ``compared_to``."""
    return rankings.rank_movers(
        *read_tables(spark, data_dir, LATEST_VALUES, VALUE_HISTORY), compared_to
    )


def rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of higher-ranked users and the USD gap to the next rank up for each user."""
    return rankings.rank_gaps(read_table(spark, data_dir, LATEST_VALUES))


def top_rank_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive valuation runs in the top ten."""
    return rankings.top_rank_streaks(read_table(spark, data_dir, VALUE_HISTORY))


def top_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the top 100 ranks by 24-hour gain."""
    return rankings.top_gainers(read_table(spark, data_dir, LATEST_VALUES))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate portfolio value percentiles for each valuation run."""
    return rankings.approx_value_percentiles(read_table(spark, data_dir, VALUE_HISTORY))
