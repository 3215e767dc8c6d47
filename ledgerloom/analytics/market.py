"""Price history analytics: OHLC candles, resampling, feed gaps, outliers and correlations."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import USD_SCALE, exceeds, ratio, subtract
from ledgerloom.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    Ticks,
    instant,
    period_index,
    to_utc,
)
from ledgerloom.operators.frames import (
    materialize,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.prices import (
    filter_positive_prices,
    get_priceable_tokens,
    get_prices_by_tick,
)
from ledgerloom.operators.timeline import Timeline, last_seen, tally
from ledgerloom.tables import PRICE_ALERTS

DAYS_PER_YEAR = 365


def daily_price_candles(prices: DataFrame) -> DataFrame:
    """Compute daily OHLC candles from each token's positive prices."""
    return (
        filter_positive_prices(prices)
        .groupBy("token_symbol", F.to_date("fetched_at").alias("day"))
        .agg(
            F.min_by("price_usd", "fetched_at").alias("open_usd"),
            F.max("price_usd").alias("high_usd"),
            F.min("price_usd").alias("low_usd"),
            F.max_by("price_usd", "fetched_at").alias("close_usd"),
            F.count("*").alias("quote_count"),
        )
    )


def hourly_price_grid(prices: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Forward-fill prices onto an hourly grid; ``is_carried`` flags prices that are at least an hour old."""
    hours = Ticks(start, end, HOUR)
    return (
        get_prices_by_tick(prices, hours)
        .select(
            "token_symbol", hours.time_of().alias("hour_at"), "price_usd", "fetched_at"
        )
        .withColumn("is_carried", F.col("fetched_at") <= F.col("hour_at") - F.lit(HOUR))
    )


def price_feed_gaps(
    tokens: DataFrame, prices: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find runs of consecutive hours from ``start`` up to ``end`` in which a priceable token received no price."""
    hours = Ticks(start, end, HOUR)
    expected_tokens = get_priceable_tokens(tokens).select("token_symbol")
    covered_hours = (
        prices.filter(
            (F.col("fetched_at") >= instant(start))
            & (F.col("fetched_at") < instant(hours.last))
        )
        .select(
            "token_symbol", period_index("fetched_at", HOUR, start).alias("hour_no")
        )
        .distinct()
        .join(expected_tokens, "token_symbol", "left_semi")
    )
    end_sentinels = expected_tokens.withColumn("hour_no", F.lit(hours.count - 1))
    expected_hour = (
        F.lag("hour_no", 1, -1).over(
            Window.partitionBy("token_symbol").orderBy("hour_no")
        )
        + 1
    )
    return (
        union_by_name(covered_hours, end_sentinels)
        .withColumn("first_missed", expected_hour)
        .filter("first_missed < hour_no")
        .select(
            "token_symbol",
            hours.time_of("first_missed").alias("gap_start"),
            hours.time_of("hour_no").alias("gap_end"),
            (F.col("hour_no") - F.col("first_missed"))
            .cast("int")
            .alias("missed_hours"),
        )
    )


def price_spikes(
    prices: DataFrame, lookback: int = 5, factor: Decimal = Decimal(2)
) -> DataFrame:
    """Find prices that are non-positive or differ from the trailing median positive price by over ``factor`` times."""
    price = F.col("price_usd")
    timeline = Timeline(prices, ["token_symbol"], ["fetched_at"]).recent(
        "earlier", F.when(price > 0, price), lookback
    )
    median = F.when(
        F.size("earlier") == lookback, F.sort_array("earlier")[lookback // 2]
    )
    reason = (
        F.when(price <= 0, "NOT_POSITIVE")
        .when(exceeds("price_usd", factor, "reference_usd"), "HIGH")
        .when(exceeds("reference_usd", factor, "price_usd"), "LOW")
    )
    prices_with_median = timeline.rows.select(
        "token_symbol", "fetched_at", "price_usd", median.alias("reference_usd")
    )
    # Explode blocks predicate pushdown of the reason filter, which would recompute each median several times.
    return prices_with_median.withColumn("reason", F.explode(F.array(reason))).filter(
        "reason is not null"
    )


def conflicting_quotes(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find tokens and timestamps with conflicting stored prices or quotes, and the price that takes precedence.

    Prices are deduplicated by token and timestamp, so without this report conflicting values are dropped silently.
    """
    precedence = F.coalesce("payload_id", F.lit(-(2**63)))
    return (
        union_by_name(prices.drop("payload_id"), quotes)
        .groupBy("token_symbol", "fetched_at")
        .agg(
            F.min_by("price_usd", precedence).alias("kept_usd"),
            F.min("price_usd").alias("lowest_usd"),
            F.max("price_usd").alias("highest_usd"),
        )
        .filter("lowest_usd < highest_usd")
    )


def price_jumps(prices: DataFrame, threshold: Decimal) -> DataFrame:
    """Find positive prices whose relative change from the token's previous price exceeds ``threshold``."""
    previous = last_seen(
        F.struct(
            F.col("fetched_at").alias("previous_at"),
            F.col("price_usd").alias("previous_usd"),
        )
    )
    timeline = Timeline(prices, ["token_symbol"], ["fetched_at"]).running(
        previous=previous, before=True
    )
    higher = F.greatest("price_usd", "previous_usd")
    lower = F.least("price_usd", "previous_usd")
    return (
        timeline.rows.select("*", "previous.*")
        .filter(exceeds(subtract(higher, lower, USD_SCALE), threshold, "previous_usd"))
        .withColumn(
            "direction",
            F.when(F.col("price_usd") > F.col("previous_usd"), "UP").otherwise("DOWN"),
        )
        .select(*PRICE_ALERTS.columns)
    )


def daily_closes(prices: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return each token's latest positive price at the end of each day and its day-over-day ``growth`` factor."""
    day_ends = Ticks(to_utc(first_day) + DAY - MICROSECOND, to_utc(last_day) + DAY, DAY)
    previous_close = F.lag("price_usd").over(
        Window.partitionBy("token_symbol").orderBy("tick_no")
    )
    return get_prices_by_tick(filter_positive_prices(prices), day_ends).select(
        "token_symbol",
        F.to_date(day_ends.time_of()).alias("day"),
        F.col("price_usd").alias("close_usd"),
        ratio("price_usd", previous_close).alias("growth"),
    )


def rolling_volatility(
    prices: DataFrame, first_day: date, last_day: date, days: int = 30
) -> DataFrame:
    """Compute the average close and annualised volatility of log returns over a trailing window."""
    window = Window.partitionBy("token_symbol").orderBy("day").rowsBetween(1 - days, 0)
    return daily_closes(prices, first_day, last_day).select(
        "token_symbol",
        "day",
        "close_usd",
        F.avg(F.col("close_usd").cast("double")).over(window).alias("average_usd"),
        F.count("growth").over(window).cast("int").alias("return_count"),
        (F.stddev_samp(F.log("growth")).over(window) * math.sqrt(DAYS_PER_YEAR)).alias(
            "volatility"
        ),
    )


def token_correlations(
    prices: DataFrame, first_day: date, last_day: date, min_days: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of daily close-to-close log returns, with one row per token pair.

    The history is first aggregated to one short vector per token, so later steps scale only with the
    number of tokens. Tokens are indexed in a ring, and each is joined to the half that follows it. This
    self-join produces exactly one row per pair and has no skewed join keys.
    """
    returns = daily_closes(prices, first_day, last_day).filter("growth is not null")
    # Closes are forward-filled, so all series end on the same day and align when sorted newest first.
    log_returns_desc = F.sort_array(
        F.collect_list(F.struct("day", F.log("growth").alias("log"))), asc=False
    )["log"]
    series = returns.groupBy("token_symbol").agg(log_returns_desc.alias("returns"))
    series = materialize(series.filter(F.size("returns") >= min_days))
    indexed = materialize(
        Timeline(series, [], ["token_symbol"]).running(token_no=tally()).rows
    )
    n_tokens = series.count()
    # With an even token count, tokens half a ring apart are paired only from the lower index to avoid duplicates.
    max_offset = F.lit((n_tokens - 1) // 2) + (
        F.lit(n_tokens % 2 == 0) & (F.col("token_no") <= n_tokens // 2)
    ).cast("int")
    pairs = (
        repartition_for_parallelism(indexed.filter(max_offset > 0), "token_symbol")
        .withColumn("step", F.explode(F.sequence(F.lit(1), max_offset)))
        .selectExpr(
            "token_symbol as one",
            "returns as a",
            f"(token_no + step - 1) % {n_tokens or 1} + 1 as token_no",
        )
        .join(
            indexed.selectExpr("token_symbol as other", "returns as b", "token_no"),
            "token_no",
        )
        .withColumn("day_count", F.least(F.size("a"), F.size("b")))
        .withColumns({side: F.slice(side, 1, F.col("day_count")) for side in "ab"})
        .withColumns(
            {
                f"mean_{side}": F.aggregate(side, F.lit(0.0), _add) / F.col("day_count")
                for side in "ab"
            }
        )
    )
    has_variance = (F.array_min("a") < F.array_max("a")) & (
        F.array_min("b") < F.array_max("b")
    )
    pearson = _co_moment("a", "b") / F.sqrt(_co_moment("a", "a") * _co_moment("b", "b"))
    return pairs.select(
        F.least("one", "other").alias("token_a"),
        F.greatest("one", "other").alias("token_b"),
        "day_count",
        F.when(has_variance, pearson).alias("correlation"),
    )


def _co_moment(left: str, right: str) -> Column:
    products = F.zip_with(
        left,
        right,
        lambda x, y: (x - F.col(f"mean_{left}")) * (y - F.col(f"mean_{right}")),
    )
    return F.aggregate(products, F.lit(0.0), _add)


def _add(total: Column, term: Column) -> Column:
    return total + term
