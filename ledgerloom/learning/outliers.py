"""Score transactions that look like typing errors or attempts to game the leaderboard.

Two baselines are computed per user: transaction value in USD, and the delay between a transaction
occurring and being recorded. Both are log-scaled and summarised by quartiles, which are robust to
outliers. Baselines for users with few transactions are shrunk towards the global baseline.
If a token had no price, the amount is compared with other amounts of the same token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import labels_where, coalesce_zero
from ledgerloom.functions.times import HOUR, to_micros
from ledgerloom.operators.frames import materialize
from ledgerloom.operators.holdings import get_movements
from ledgerloom.operators.prices import filter_positive_prices, with_price_as_of
from ledgerloom.tables import POSITION

# Weight of the global baseline, as an equivalent number of the user's own transactions.
PRIOR_WEIGHT = 5
# Lower bound on the log-scale spread, so a deviation by a factor of about 1.6 is never flagged.
MIN_SPREAD = 0.5
# The interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def score_unusual_transactions(
    ledger: DataFrame, prices: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return an outlier ``score``, in standard deviations, for each transaction with a user and a token.

    ``reasons`` lists which of the TOO_LARGE, TOO_SMALL, BACKDATED and FUTURE_DATED checks exceed ``threshold``.
    Historical imports are common, so the timing component is capped at half the ``threshold``. Timing alone
    only sets ``is_unusual`` for future-dated transactions.
    """
    lag_hours = (
        F.unix_micros("created_at") - F.unix_micros("occurred_at")
    ) / to_micros(HOUR)
    movements_df = get_movements(ledger).select(
        "tx_id",
        *POSITION,
        "amount",
        "occurred_at",
        (F.signum(lag_hours) * F.log1p(F.abs(lag_hours))).alias("delay"),
    )
    features_df = materialize(
        with_price_as_of(movements_df, filter_positive_prices(prices)).selectExpr(
            "tx_id",
            *POSITION,
            "delay",
            "ln(amount) as units",
            "ln(amount) + ln(price_usd) as dollars",
        )
    )
    user_stats_df = materialize(
        _compute_baseline_stats(
            features_df, "user_id", ["dollars", "delay"], PRIOR_WEIGHT
        )
    )
    token_stats_df = materialize(
        _compute_baseline_stats(features_df, "token_symbol", ["units"], 0)
    )

    size_z = F.col("size_deviation")
    timing_z = F.col("timing_deviation")
    is_future = F.col("delay") < -threshold * MIN_SPREAD
    flags = {
        "TOO_LARGE": size_z > threshold,
        "TOO_SMALL": size_z < -threshold,
        "BACKDATED": timing_z > threshold,
        "FUTURE_DATED": is_future,
    }
    timing_score = F.when(is_future, threshold).otherwise(
        F.least(F.greatest(timing_z, F.lit(0.0)), F.lit(threshold)) / 2
    )
    return (
        features_df.join(user_stats_df, "user_id")
        .join(token_stats_df, "token_symbol")
        .withColumns(
            {
                "size_deviation": F.coalesce(_z_score("dollars"), _z_score("units")),
                "timing_deviation": coalesce_zero(_z_score("delay")),
            }
        )
        .select(
            "tx_id",
            *POSITION,
            F.exp("dollars").alias("value_usd"),
            F.exp("dollars_centre").alias("usual_value_usd"),
            size_z,
            timing_z,
            F.hypot(size_z, timing_score).alias("score"),
            labels_where(flags).alias("reasons"),
        )
        .withColumn("is_unusual", F.col("score") >= threshold)
    )


def _compute_baseline_stats(
    df: DataFrame, group_key: str, metrics: list[str], prior_weight: int
) -> DataFrame:
    """Compute the median and IQR-based spread of each metric per group, shrunk towards the global values."""
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name)
        for name in metrics
    ]
    stats_df = df.groupBy(group_key).agg(
        *quartiles, *(F.count(name).alias(f"{name}_count") for name in metrics)
    )
    prior_quartiles = (
        df.agg(F.struct(*quartiles)).scalar() if prior_weight else F.struct(*metrics)
    )

    stat_cols = []
    for name in metrics:
        weight = F.try_divide(f"{name}_count", F.col(f"{name}_count") + prior_weight)
        q1, median, q3 = (
            weight * F.col(name)[i] + (1 - weight) * F.col("everybody")[name][i]
            for i in range(3)
        )
        spread = F.greatest((q3 - q1) / NORMAL_IQR, F.lit(MIN_SPREAD))
        stat_cols += [median.alias(f"{name}_centre"), spread.alias(f"{name}_spread")]
    return stats_df.withColumn("everybody", prior_quartiles).select(
        group_key, *stat_cols
    )


def _z_score(metric: str) -> Column:
    return (F.col(metric) - F.col(f"{metric}_centre")) / F.col(f"{metric}_spread")
