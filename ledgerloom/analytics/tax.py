"""Annual tax reporting under simplified rules that are not specific to any jurisdiction.

- Only sales are taxable disposals, with a FIFO cost basis. Staking and unstaking leave
  ownership and lots unchanged; an outgoing transfer consumes lots without realising a gain.
- Gains on lots held for more than a year are long-term. Any quantity sold beyond the recorded lots has no known
  cost basis, so all its proceeds are a short-term gain. Lots predating their token's first price also have no known cost.
- Airdrops are income at their value on receipt, which also becomes their cost basis.
- Net losses are carried forward indefinitely and offset later gains, but never income.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.analytics.balances import TIME_ORDER
from ledgerloom.analytics.lots import lot_matches
from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.decimals import (
    USD_SCALE,
    add,
    subtract,
    total_value,
    usd_value,
)
from ledgerloom.functions.times import DAY
from ledgerloom.operators.frames import materialize, union_by_name
from ledgerloom.operators.holdings import get_movements
from ledgerloom.operators.prices import filter_positive_prices, with_price_as_of
from ledgerloom.operators.timeline import Timeline, last_seen
from ledgerloom.tables import POSITION

LONG_TERM_MONTHS = 12

TOTALS = [
    "disposal_count",
    "proceeds_usd",
    "cost_usd",
    "uncovered_proceeds_usd",
    "unknown_cost_proceeds_usd",
    "short_term_gain_usd",
    "long_term_gain_usd",
    "income_usd",
    "unpriced_count",
]


def tax_year_reports(
    ledger: DataFrame, prices: DataFrame, long_term_months: int = LONG_TERM_MONTHS
) -> DataFrame:
    """Return one row of tax totals per user and calendar year with a sale or an airdrop.

    ``unpriced_count`` counts the sales and airdrops valued at 0 due to a missing price. Gains are overstated by
    the missing cost basis of ``unknown_cost_proceeds_usd``: proceeds from unpriced lots or with no matching lot.
    """
    prices = filter_positive_prices(prices)
    taxable_events = union_by_name(
        _disposals(ledger, prices, long_term_months), _airdrop_income(ledger, prices)
    )
    yearly_totals = taxable_events.groupBy(
        "user_id", F.year("occurred_at").alias("tax_year")
    ).agg(*(coalesce_zero(F.sum(name)).alias(name) for name in TOTALS))
    return _carry_losses_forward(yearly_totals)


def wash_sales(
    ledger: DataFrame, prices: DataFrame, within: timedelta = 30 * DAY
) -> DataFrame:
    """Return sales at a FIFO loss where the same user repurchased the token ``within`` the given period.

    Many tax regimes disallow these losses. ``tax_year_reports`` includes them, so they are listed here for review.
    """
    losses = _disposals(
        ledger, filter_positive_prices(prices), LONG_TERM_MONTHS
    ).filter("gain_usd < 0")
    purchases = (
        get_movements(ledger)
        .filter("tx_type = 'BUY'")
        .select("tx_id", *POSITION, "occurred_at")
    )
    trades = union_by_name(
        purchases, materialize(losses.select(*purchases.columns, "gain_usd"))
    )
    is_loss = F.col("gain_usd").isNotNull()
    return (
        Timeline(trades, POSITION, TIME_ORDER)
        .running(
            next=last_seen(F.when(~is_loss, F.struct("tx_id", "occurred_at"))),
            backwards=True,
        )
        .rows.filter(
            is_loss
            & (F.col("next.occurred_at") <= F.col("occurred_at") + F.lit(within))
        )
        .selectExpr(
            "tx_id",
            *POSITION,
            "gain_usd",
            "occurred_at as sold_at",
            "next.tx_id as purchase_tx_id",
            "next.occurred_at as bought_at",
        )
    )


def _disposals(
    ledger: DataFrame, prices: DataFrame, long_term_months: int
) -> DataFrame:
    non_staking_ledger = ledger.filter("tx_type not in ('STAKE', 'UNSTAKE')")
    return lot_matches(
        non_staking_ledger,
        prices,
        lambda matches: _totals_by_sale(matches, long_term_months),
    )


def _totals_by_sale(matches: DataFrame, long_term_months: int) -> DataFrame:
    sales = matches.filter("tx_type = 'SELL'")
    is_long_term = F.col("occurred_at") > F.col("acquired_at") + F.make_ym_interval(
        months=F.lit(long_term_months)
    )
    long_term_quantity = F.when(is_long_term, F.col("quantity"))
    unpriced_quantity = coalesce_zero(
        F.when(F.col("lot_price") == 0, F.col("quantity"))
    )
    return (
        sales.groupBy("user_id", "token_symbol", "tx_id", "occurred_at", "price_usd")
        .agg(
            F.sum("quantity").alias("covered"),
            F.sum("uncovered").alias("uncovered"),
            F.sum(unpriced_quantity).alias("unpriced"),
            coalesce_zero(F.sum(long_term_quantity)).alias("long_term"),
            total_value("quantity", "lot_price").alias("cost_usd"),
            total_value(long_term_quantity, "lot_price").alias("long_term_cost"),
        )
        .withColumns(
            {
                "sold": add("covered", "uncovered"),
                "of_unknown_cost": add("unpriced", "uncovered"),
            }
        )
        .withColumns(
            {
                "proceeds_usd": usd_value("sold", "price_usd"),
                "uncovered_proceeds_usd": usd_value("uncovered", "price_usd"),
                "unknown_cost_proceeds_usd": usd_value("of_unknown_cost", "price_usd"),
                "long_term_proceeds": usd_value("long_term", "price_usd"),
            }
        )
        .withColumn("gain_usd", _subtract_usd("proceeds_usd", "cost_usd"))
        .withColumn(
            "long_term_gain_usd", _subtract_usd("long_term_proceeds", "long_term_cost")
        )
        .withColumns(
            {
                "short_term_gain_usd": _subtract_usd("gain_usd", "long_term_gain_usd"),
                "disposal_count": F.lit(1),
                "unpriced_count": (F.col("price_usd") == 0).cast("int"),
            }
        )
    )


def _airdrop_income(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    airdrops = get_movements(ledger).filter("tx_type = 'AIRDROP'")
    return with_price_as_of(airdrops, prices).select(
        "user_id",
        "occurred_at",
        usd_value("amount", "price_usd").alias("income_usd"),
        F.col("price_usd").isNull().cast("int").alias("unpriced_count"),
    )


def _carry_losses_forward(yearly_totals: DataFrame) -> DataFrame:
    """Apply loss carryforward, taxing only the cumulative net gain above its previous high-water mark."""
    cumulative_window = Window.partitionBy("user_id").orderBy("tax_year")
    return (
        yearly_totals.withColumn(
            "net_gain_usd", add("short_term_gain_usd", "long_term_gain_usd", USD_SCALE)
        )
        .withColumn("cumulative", F.sum("net_gain_usd").over(cumulative_window))
        .withColumn(
            "taxed", F.greatest(F.max("cumulative").over(cumulative_window), F.lit(0))
        )
        .withColumn("loss_carried_out_usd", _subtract_usd("taxed", "cumulative"))
        .withColumns(
            {
                "taxed_before": coalesce_zero(F.lag("taxed").over(cumulative_window)),
                "loss_carried_in_usd": coalesce_zero(
                    F.lag("loss_carried_out_usd").over(cumulative_window)
                ),
            }
        )
        .withColumn("taxable_gain_usd", _subtract_usd("taxed", "taxed_before"))
        .select(
            *yearly_totals.columns,
            "net_gain_usd",
            "loss_carried_in_usd",
            "taxable_gain_usd",
            "loss_carried_out_usd",
        )
    )


def _subtract_usd(left: str, right: str) -> Column:
    return subtract(left, right, USD_SCALE)
