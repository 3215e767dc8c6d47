"""Portfolio performance: attribution, time- and money-weighted returns, and drawdowns."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import (
    USD_SCALE,
    exact_value_to_double,
    ratio,
    ratio_sort_key,
    round_exact_value,
    subtract,
    sum_exact_values,
    total_value,
    exact_value,
)
from ledgerloom.functions.times import DAY, Ticks, instant, to_micros, to_utc
from ledgerloom.operators.frames import first_per_key, materialize
from ledgerloom.operators.holdings import compute_holdings_by_tick, get_movements
from ledgerloom.operators.prices import (
    filter_positive_prices,
    get_prices_by_tick,
    with_price_as_of,
    with_prices_at,
)
from ledgerloom.operators.timeline import Timeline, highest
from ledgerloom.tables import POSITION

# The money-weighted growth factor is searched for between 1/100 and 100. Over that range, these numbers
# of Taylor series terms and bisection iterations are enough for double precision.
MAX_GROWTH = 100.0
SERIES_TERMS = 26
BISECTION_ITERATIONS = 44


def value_change_attribution(
    ledger: DataFrame, prices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Decompose each portfolio's change in value into a price effect and a net flow effect."""
    start_amount = F.when(
        F.col("occurred_at") <= instant(start), F.col("signed_amount")
    )
    positions = (
        get_movements(ledger)
        .filter(F.col("occurred_at") <= instant(end))
        .groupBy(*POSITION)
        .agg(
            F.sum(start_amount).alias("start_amount"),
            F.sum("signed_amount").alias("end_amount"),
        )
    )
    return (
        with_prices_at(positions, prices, start_price=start, end_price=end)
        .groupBy("user_id")
        .agg(
            total_value("start_amount", "start_price").alias("start_value_usd"),
            total_value("start_amount", "end_price").alias("if_untouched"),
            total_value("end_amount", "end_price").alias("end_value_usd"),
        )
        .select(
            "user_id",
            "start_value_usd",
            subtract("if_untouched", "start_value_usd", USD_SCALE).alias(
                "price_effect_usd"
            ),
            subtract("end_value_usd", "if_untouched", USD_SCALE).alias(
                "flow_effect_usd"
            ),
            "end_value_usd",
        )
    )


def time_weighted_returns(
    ledger: DataFrame, prices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compound the daily growth factors of each user's start-of-day holdings, excluding the effect of flows."""
    next_price = F.lead("price_usd").over(
        Window.partitionBy("token_symbol").orderBy("tick_no")
    )
    daily_prices = get_prices_by_tick(
        filter_positive_prices(prices), Ticks(start, end, DAY)
    ).select(
        "token_symbol",
        "tick_no",
        F.col("price_usd").cast("double").alias("opening"),
        next_price.cast("double").alias("closing"),
    )
    amount = F.col("total_amount").cast("double")
    return (
        compute_holdings_by_tick(
            ledger, Ticks(start, to_utc(end) - DAY, DAY), "occurred_at"
        )
        .filter("total_amount > 0")
        .join(materialize(daily_prices), ["token_symbol", "tick_no"])
        .groupBy("user_id", "tick_no")
        .agg(
            (F.sum(amount * F.col("closing")) / F.sum(amount * F.col("opening"))).alias(
                "factor"
            )
        )
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("days_invested"),
            F.product("factor").alias("growth"),
        )
    )


def money_weighted_returns(
    ledger: DataFrame, prices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Solve for the period growth factor ``g`` at which each user's flows compound to their end value.

    ``g`` is the root of ``sum(flow * g ** t) - end value``, where ``t`` is the fraction of the period
    remaining. It is null if there is no sign change in the search range. The sum is a power series in
    ``log(g)`` whose coefficients are ordinary aggregates, so a single pass reduces any number of flows
    to a fixed set of coefficients per user, and root finding never rescans the flows.
    """
    prices = filter_positive_prices(prices)
    txs = (
        get_movements(ledger)
        .filter(F.col("occurred_at") < instant(end))
        .select(
            "tx_id",
            *POSITION,
            "signed_amount",
            F.greatest("occurred_at", instant(start)).alias("at"),
        )
    )
    priced = with_prices_at(
        with_price_as_of(txs, prices, "at").filter("price_usd is not null"),
        prices,
        end_price=end,
    )
    # Net flows with the same timestamp using exact arithmetic so offsetting flows leave no floating-point error.
    flows = priced.groupBy("user_id", "at").agg(
        F.count("*").alias("flow_count"),
        exact_value_to_double(
            sum_exact_values(exact_value("signed_amount", "price_usd"))
        ).alias("flow"),
        sum_exact_values(exact_value("signed_amount", "end_price")).alias("end_worth"),
    )
    centered_time = (to_micros(end) - F.unix_micros("at")) / (
        to_micros(end) - to_micros(start)
    ) - 0.5
    coefficients = [
        F.expr(f"sum(flow * pow(from_middle, {power})) / {math.factorial(power)}D")
        for power in reversed(range(SERIES_TERMS))
    ]
    per_user = (
        flows.withColumn("from_middle", centered_time)
        .groupBy("user_id")
        .agg(
            F.sum("flow_count").alias("flow_count"),
            round_exact_value(sum_exact_values("end_worth")).alias("end_value_usd"),
            F.array(*coefficients).alias("coefficients"),
        )
    )
    return _solve_growth_factor(per_user).select(
        "user_id", "flow_count", "end_value_usd", "growth"
    )


def max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each user's maximum drawdown from an earlier positive peak, as a fraction of that peak."""
    peak_sort_key = F.struct(
        "total_value_usd", -F.unix_micros("calculated_at"), "calculated_at"
    )
    timeline = Timeline(history, ["user_id"], ["calculated_at"]).running(
        peak=highest(peak_sort_key)
    )
    drawdowns = timeline.rows.filter("peak.total_value_usd > 0").selectExpr(
        "user_id",
        "peak.calculated_at as peak_at",
        "peak.total_value_usd as peak_usd",
        "calculated_at as trough_at",
        "total_value_usd as trough_usd",
    )
    worst_drawdowns = first_per_key(
        drawdowns, ["user_id"], [ratio_sort_key("trough_usd", "peak_usd"), "trough_at"]
    )
    max_drawdown = ratio(
        subtract("peak_usd", "trough_usd", USD_SCALE), "peak_usd"
    ).alias("max_drawdown")
    return worst_drawdowns.select(
        "user_id", max_drawdown, "peak_at", "peak_usd", "trough_at", "trough_usd"
    )


def _solve_growth_factor(per_user: DataFrame) -> DataFrame:
    """Solve for each user's growth factor by bisection in log space."""
    log_bound = math.log(MAX_GROWTH)

    def residual_sign(x: Column) -> Column:
        series = F.aggregate(
            "coefficients", F.lit(0.0), lambda acc, coefficient: acc * x + coefficient
        )
        return F.signum(F.exp(x / 2) * series - F.col("target"))

    def bisect_step(low: Column, width: Column) -> Column:
        return F.when(
            residual_sign(low + width) == F.col("low_sign"), low + width
        ).otherwise(low)

    widths = F.transform(
        F.sequence(F.lit(0), F.lit(BISECTION_ITERATIONS)),
        lambda step: log_bound / F.pow(2.0, step),
    )
    root = F.exp(F.aggregate(widths, F.lit(-log_bound), bisect_step))
    return (
        per_user.withColumn("target", F.col("end_value_usd").cast("double"))
        .withColumn("low_sign", residual_sign(F.lit(-log_bound)))
        .withColumn(
            "growth",
            F.when(F.col("low_sign") * residual_sign(F.lit(log_bound)) < 0, root),
        )
    )
