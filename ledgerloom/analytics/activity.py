"""Usage metrics: transaction volume, cohort retention and active users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.decimals import (
    round_exact_value,
    sum_exact_values,
    exact_value,
)
from ledgerloom.functions.times import DAY, instant
from ledgerloom.operators.prices import with_price_as_of

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def volume_rollup(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Roll up transaction count, distinct users and USD volume by month, token and transaction type.

    Rows are pre-aggregated per user without rounding, so the rollup expands those aggregates, not the full ledger.
    """
    dimensions = ["month", "token_symbol", "tx_type"]
    per_user = (
        with_price_as_of(ledger.filter("token_symbol is not null"), prices)
        .withColumn("month", F.trunc("occurred_at", "month"))
        .groupBy(*dimensions, "user_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(F.col("price_usd").isNull()).alias("unpriced_count"),
            sum_exact_values(exact_value("amount", "price_usd")).alias("volume"),
        )
    )
    totals = per_user.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("tx_count").alias("tx_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("unpriced_count").alias("unpriced_count"),
        round_exact_value(sum_exact_values("volume")).alias("volume_usd"),
    )
    return totals.select(
        "level", *dimensions, "tx_count", "user_count", "unpriced_count", "volume_usd"
    )


def cohort_retention(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that records transactions in each week from sign-up onward."""
    week = F.trunc("created_at", "week")
    user_cohorts = users.filter("created_at is not null").select(
        "user_id", week.alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        ledger.select("user_id", week.alias("week"))
        .distinct()
        .join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .selectExpr(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "active_users / cohort_size as retention",
        )
    )


def approx_active_users(
    ledger: DataFrame,
    first_day: date,
    last_day: date,
    windows: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate distinct users per token over trailing N-day windows by merging daily HyperLogLog sketches."""
    lookback_days = max(windows) - 1
    start = instant(first_day - lookback_days * DAY)
    end = instant(last_day + DAY)
    sketches = (
        ledger.dropna(subset=["user_id", "token_symbol"])
        .filter((F.col("occurred_at") >= start) & (F.col("occurred_at") < end))
        .groupBy("token_symbol", F.to_date("occurred_at").alias("active_day"))
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K).alias("sketch"))
    )

    def estimate_users(days: int) -> Column:
        window_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        return coalesce_zero(F.hll_sketch_estimate(window_sketch)).alias(
            f"users_{days}d"
        )

    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .withColumn("day", F.date_add("active_day", "age"))
        .filter(F.col("day").between(first_day, last_day))
        .groupBy("token_symbol", "day")
        .agg(*map(estimate_users, windows))
    )
