"""Forecast daily transaction counts per token over a one-week horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import coalesce_zero, sum_where
from ledgerloom.functions.times import DAY, instant
from ledgerloom.operators.frames import materialize

DAYS_PER_WEEK = 7


def forecast_token_activity(
    ledger: DataFrame, start_date: date, half_life_days: float = 14
) -> DataFrame:
    """Return a daily ``forecast`` for the week from ``start_date``, with the actual and previous week's counts.

    The forecast is the token's level (an exponentially weighted mean of its daily history) times a day-of-week
    factor. Most tokens trade too rarely to estimate weekly seasonality, so it is pooled across all tokens.
    """
    day_no = F.col("day_no")
    day_offset = F.datediff("occurred_at", F.lit(start_date))
    daily_counts = materialize(
        ledger.filter(
            F.col("token_symbol").isNotNull()
            & (F.col("occurred_at") < instant(start_date + DAYS_PER_WEEK * DAY))
        )
        .groupBy("token_symbol", day_offset.alias("day_no"))
        .count()
    )
    is_history = day_no < 0
    weekday = F.pmod(day_no, F.lit(DAYS_PER_WEEK))
    seasonality = daily_counts.agg(
        F.array(
            *(
                sum_where(is_history & (weekday == day), "count") + 1
                for day in range(DAYS_PER_WEEK)
            )
        )
    )

    decay = 0.5 ** (1 / half_life_days)
    history_days = -F.min(day_no)
    weighted_count = (
        F.pow(decay, -1 - day_no) * F.col("count") / F.col("rhythm")[weekday]
    )
    level = F.try_divide(
        sum_where(is_history, weighted_count) * (1 - decay),
        1 - F.pow(decay, history_days),
    )
    counts = F.map_from_entries(
        F.collect_list(F.when(day_no >= -DAYS_PER_WEEK, F.struct(day_no, "count")))
    )
    return (
        daily_counts.withColumn("rhythm", seasonality.scalar())
        .groupBy("token_symbol", "rhythm")
        .agg(
            level.alias("level"),
            counts.alias("counts"),
            F.min(day_no).alias("first_day_no"),
        )
        .filter("first_day_no < 0")
        .select("*", F.posexplode("rhythm").alias("day_no", "factor"))
        .select(
            "token_symbol",
            F.date_add(F.lit(start_date), day_no).alias("day"),
            (F.col("level") * F.col("factor")).alias("forecast"),
            coalesce_zero(F.col("counts")[day_no]).alias("actual_count"),
            coalesce_zero(F.col("counts")[day_no - DAYS_PER_WEEK]).alias(
                "last_week_count"
            ),
        )
    )
