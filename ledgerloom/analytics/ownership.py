"""Token ownership analytics: total exposure, concentration, top holders and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import subtract, usd_value
from ledgerloom.operators.frames import (
    prepare_lookup_side,
    materialize,
    repartition_for_parallelism,
)
from ledgerloom.operators.prices import with_latest_price
from ledgerloom.operators.timeline import Timeline, last_seen, tally


def token_exposure(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute total holdings per token and the Gini coefficient of its positive holdings.

    With holdings sorted ascending, the gap between ranks ``k`` and ``k + 1`` contributes to ``k * (n - k)``
    pairwise differences, so they can be summed with a sort instead of a self-join.
    """
    amount = F.col("total_amount")
    positive_amount = F.when(amount > 0, amount)
    balances = materialize(holdings.select("token_symbol", "total_amount", "user_id"))
    ranked = Timeline(balances, ["token_symbol"], ["total_amount", "user_id"]).running(
        smaller=tally(amount > 0), next_smaller=last_seen(positive_amount), before=True
    )
    weighted_gap = subtract(amount, "next_smaller").cast("double") * F.col("smaller")
    n_holders = F.count(positive_amount)
    pairwise_diff_sum = F.coalesce(
        n_holders * F.sum(weighted_gap) - F.sum(weighted_gap * F.col("smaller")),
        F.lit(0.0),
    )
    totals = ranked.rows.groupBy("token_symbol").agg(
        n_holders.alias("holders"),
        F.count_if(amount < 0).alias("overdrawn"),
        F.sum(amount).alias("net_amount"),
        F.try_divide(
            pairwise_diff_sum, n_holders * F.sum(positive_amount.cast("double"))
        ).alias("gini"),
    )
    value = usd_value("net_amount", "price_usd").alias("net_value_usd")
    return with_latest_price(totals, prices).select(
        "token_symbol", "holders", "overdrawn", "net_amount", value, "gini"
    )


def top_holders(holdings: DataFrame, count: int = 10) -> DataFrame:
    """Return each token's top holders and their share of its supply. Each task shuffles only its local top N."""
    positive_holdings = holdings.filter("total_amount > 0")
    supply = positive_holdings.groupBy("token_symbol").agg(
        F.sum(F.col("total_amount").cast("double")).alias("supply")
    )
    rank_window = Window.partitionBy("token_symbol").orderBy(
        F.desc("total_amount"), "user_id"
    )
    return (
        positive_holdings.withColumn("holder_no", F.row_number().over(rank_window))
        .filter(F.col("holder_no") <= count)
        .join(supply, "token_symbol")
        .selectExpr(
            "token_symbol",
            "holder_no",
            "user_id",
            "total_amount",
            "total_amount / supply as share",
        )
    )


def token_baskets(
    holdings: DataFrame, min_share: Fraction = Fraction(2, 100), min_holders: int = 3
) -> DataFrame:
    """Mine frequent itemsets of two or more tokens held together using FP-Growth, and compute their lift."""
    positive_holdings = holdings.filter("total_amount > 0")
    baskets = materialize(
        positive_holdings.groupBy("user_id").agg(
            F.collect_set("token_symbol").alias("items")
        )
    )
    n_users = baskets.count()
    min_freq = max(min_holders, math.ceil(min_share * n_users))
    # Subtract 0.5 from the count so floating-point error cannot shift the support threshold.
    min_support = min(1.0, (min_freq - 0.5) / max(n_users, 1))
    itemsets = materialize(
        FPGrowth(minSupport=min_support)
        .fit(repartition_for_parallelism(baskets))
        .freqItemsets.filter(F.col("freq") >= min_freq)
    )
    single_tokens = itemsets.filter("size(items) = 1")
    shares = single_tokens.select(
        F.col("items")[0].alias("token"), (F.col("freq") / n_users).alias("share")
    )
    return (
        itemsets.filter("size(items) > 1")
        .selectExpr(
            "sort_array(items) as symbols",
            "freq as holder_count",
            "explode(items) as token",
        )
        .join(prepare_lookup_side(shares), "token")
        .groupBy("symbols", "holder_count")
        .agg((F.col("holder_count") / n_users / F.product("share")).alias("lift"))
    )
