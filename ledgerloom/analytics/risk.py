"""Portfolio risk metrics: concentration, stale price exposure and value at risk."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.market import daily_closes
from ledgerloom.functions.decimals import negate, total_value, exact_value
from ledgerloom.functions.times import DAY, instant
from ledgerloom.operators.frames import materialize, repartition_for_parallelism
from ledgerloom.operators.prices import with_latest_price


def long_positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return positive holdings whose latest price is positive, with their ``value`` as a double."""
    priced_holdings = with_latest_price(
        holdings.filter("total_amount > 0"), prices
    ).filter("price_usd > 0")
    return priced_holdings.withColumn(
        "value", F.col("total_amount").cast("double") * F.col("price_usd")
    )


def portfolio_concentration(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each user's largest position, its weight, and the Herfindahl index (sum of squared weights)."""
    value = F.col("value")
    value_desc_key = F.struct(
        exact_value(negate("total_amount"), "price_usd"), "token_symbol"
    )
    concentration = F.sum(value * value) / (F.sum(value) * F.sum(value))
    return (
        long_positions(holdings, prices)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("position_count"),
            F.min(value_desc_key)["token_symbol"].alias("top_token"),
            (F.max(value) / F.sum(value)).alias("top_weight"),
            F.greatest(concentration, 1 / F.count("*")).alias("concentration"),
        )
    )


def stale_price_exposure(
    holdings: DataFrame, prices: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return users holding tokens with stale or missing prices, with counts and values by price freshness."""
    is_fresh = F.col("fetched_at") >= instant(stale_before)
    return (
        with_latest_price(holdings.filter("total_amount != 0"), prices)
        .groupBy("user_id")
        .agg(
            F.count_if(is_fresh).alias("fresh_count"),
            F.count_if(~is_fresh).alias("stale_count"),
            F.count_if(F.col("price_usd").isNull()).alias("unpriced_count"),
            total_value("total_amount", F.when(is_fresh, F.col("price_usd"))).alias(
                "fresh_value_usd"
            ),
            total_value("total_amount", F.when(~is_fresh, F.col("price_usd"))).alias(
                "stale_value_usd"
            ),
            F.min("fetched_at").alias("oldest_price_at"),
        )
        .filter("stale_count + unpriced_count > 0")
    )


def portfolio_value_at_risk(
    holdings: DataFrame,
    prices: DataFrame,
    last_day: date,
    days: int = 60,
    tail_days: int = 3,
) -> DataFrame:
    """Estimate value at risk for current holdings by historical simulation over the last ``days`` daily returns.

    Value at risk is the smallest of the ``tail_days`` worst losses (3 of 60 for 95% confidence),
    and expected shortfall is their mean.
    """
    returns_by_age = F.map_from_entries(
        F.collect_list(
            F.struct(F.datediff(F.lit(last_day), "day"), F.col("growth") - 1)
        )
    )
    ages = F.sequence(F.lit(0), F.lit(days - 1))
    scenarios = (
        daily_closes(prices, last_day - days * DAY, last_day)
        .groupBy("token_symbol")
        .agg(
            F.max_by("close_usd", "day").cast("double").alias("close"),
            returns_by_age.alias("moves"),
        )
        .withColumn(
            "moves",
            F.transform(ages, lambda age: F.coalesce(F.col("moves")[age], F.lit(0.0))),
        )
    )
    tail_losses = F.slice(F.sort_array(F.collect_list("loss"), asc=False), 1, tail_days)
    # Average the excess losses so that rounding cannot push expected shortfall below value at risk.
    value_at_risk = F.array_min("worst")
    mean_excess = (
        F.aggregate("worst", F.lit(0.0), lambda acc, loss: acc + (loss - value_at_risk))
        / tail_days
    )
    return (
        repartition_for_parallelism(holdings.filter("total_amount != 0"), "user_id")
        .join(materialize(scenarios), "token_symbol")
        .withColumn("exposure", F.col("total_amount") * F.col("close"))
        .select("user_id", "exposure", F.posexplode("moves").alias("age", "move"))
        .groupBy("user_id", "age")
        .agg(F.sum(-F.col("exposure") * F.col("move")).alias("loss"))
        .groupBy("user_id")
        .agg(tail_losses.alias("worst"))
        .select(
            "user_id",
            value_at_risk.alias("value_at_risk_usd"),
            (value_at_risk + mean_excess).alias("expected_shortfall_usd"),
        )
    )
