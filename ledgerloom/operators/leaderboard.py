"""Leaderboards: users ranked by portfolio value using a dense rank (ties share a rank, with no gaps)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import Ticks, instant
from ledgerloom.operators.frames import materialize, get_column_span
from ledgerloom.operators.timeline import with_dense_rank
from ledgerloom.operators.valuation import (
    compute_value_series,
    compute_values_from_ledger,
)
from ledgerloom.tables import LEADERBOARD_SNAPSHOTS


def rank_portfolios(
    portfolio_values: DataFrame,
    per: str | None = None,
    name: str = "rank",
    users: int | None = None,
) -> DataFrame:
    """Rank by ``total_value_usd`` descending, either globally or partitioned by the time column ``per``.

    Pass the number of ``users`` if known, so that leaderboards too small to need slicing are read only once.
    """
    return with_dense_rank(
        portfolio_values,
        "total_value_usd",
        "user_id",
        name,
        within=[per] if per else [],
        longest=users,
    )


def take_snapshot(latest_values: DataFrame, snapshot_at: datetime) -> DataFrame:
    """Rank the latest portfolio values, including stale ones, and timestamp them with ``snapshot_at``."""
    ranked = rank_portfolios(
        latest_values.select("user_id", "total_value_usd", "pct_gain_24h")
    )
    return ranked.withColumn("snapshot_at", instant(snapshot_at)).select(
        *LEADERBOARD_SNAPSHOTS.columns
    )


def get_current_leaderboard(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot; users that appear only in older snapshots are excluded.

    Its timestamp is collected first and used as a literal, so Parquet predicate pushdown skips older snapshots.
    """
    span = get_column_span(snapshots, "snapshot_at")
    return (
        snapshots.filter(F.col("snapshot_at") == instant(span.last))
        if span
        else snapshots
    )


def leaderboard_as_of(
    ledger: DataFrame, prices: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the leaderboard and 24-hour gains at ``as_of``, using only the ledger and prices."""
    return rank_portfolios(
        materialize(compute_values_from_ledger(ledger, prices, as_of))
    ).select("user_id", "rank", "total_value_usd", "baseline_usd", "pct_gain_24h")


def build_snapshot_series(
    ledger: DataFrame, prices: DataFrame, ticks: Ticks
) -> DataFrame:
    """Compute each holder's portfolio value, 24-hour gain and rank at every tick."""
    return rank_portfolios(
        materialize(compute_value_series(ledger, prices, ticks)), per="tick_at"
    )
