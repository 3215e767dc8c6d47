"""Cost basis and gains using FIFO or average cost, computed without row-by-row iteration.

Each inflow creates a lot at its as-of price, or 0 if unpriced. Outflows are capped at the quantity held
and any excess is ignored, so the quantity held equals the running balance plus the largest overdraft
so far. A position's lots and outflows each form consecutive intervals of cumulative quantity starting
at zero, which reduces FIFO matching to a merge of two sets of intervals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.balances import TIME_ORDER
from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.decimals import (
    USD_SCALE,
    ratio,
    subtract,
    total_value,
    usd_value,
)
from ledgerloom.functions.flows import is_inflow
from ledgerloom.operators.frames import semi_join, materialize, union_by_name
from ledgerloom.operators.holdings import get_movements, with_signed_amount
from ledgerloom.operators.prices import with_latest_price, with_price_as_of
from ledgerloom.operators.timeline import Timeline, highest, last_seen, total
from ledgerloom.tables import POSITION


def price_transactions(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each transaction's as-of price and its USD value at that price."""
    priced = with_price_as_of(
        ledger.select("tx_id", "token_symbol", "amount", "occurred_at"), prices
    )
    return priced.select(
        "tx_id",
        "price_usd",
        F.col("fetched_at").alias("priced_at"),
        usd_value("amount", "price_usd").alias("value_usd"),
    )


def lot_matches(
    ledger: DataFrame,
    prices: DataFrame,
    summarize: Callable[[DataFrame], DataFrame] = lambda matches: matches,
) -> DataFrame:
    """Match outflows to lots in FIFO order, returning each match's ``quantity``, ``lot_price`` and ``acquired_at``.

    Every outflow has at least one row, possibly with quantity 0, and its ``uncovered`` amounts sum to
    the quantity not matched to any lot. The output row count never exceeds the transaction count.

    Only hot positions (too large for one task) are materialized and shuffled between steps. The rest are shuffled
    once and keep that partitioning through matching and ``summarize``, which must process positions independently.
    """
    hot_txs, other_txs = Timeline(
        _select_transactions(ledger), POSITION, TIME_ORDER
    ).hot_and_others()
    inventories = [_build_priced_inventory(other_txs, prices, whole=True)]
    if hot_txs is not None:
        hot_txs = materialize(hot_txs)
        inventories.append(
            _build_priced_inventory(
                hot_txs, semi_join(prices, hot_txs, ["token_symbol"])
            )
        )
    return union_by_name(
        *(summarize(_match_fifo_lots(inventory)) for inventory in inventories)
    )


def _match_fifo_lots(inventory: Timeline) -> DataFrame:
    outflow = F.struct("ends_at", "tx_id", "tx_type", "occurred_at", "price_usd")
    intervals = inventory.derive(
        starts_at=subtract(
            "acquired",
            F.when(is_inflow(), F.col("amount")).otherwise(F.col("held_before")),
        ),
        ends_at=F.when(is_inflow(), F.col("acquired")).otherwise(
            subtract("acquired", "held")
        ),
        uncovered=F.when(
            ~is_inflow(), F.greatest(subtract("amount", "held_before"), F.lit(0))
        ),
    )
    detail_cols = ["tx_type", "occurred_at", "price_usd", "ends_at", "uncovered"]
    is_nonempty = F.col("starts_at") < F.col("ends_at")
    merged = intervals.reorder(["starts_at", "tx_id"], keep=detail_cols).running(
        lot=last_seen(
            F.when(is_inflow(), F.struct("ends_at", "occurred_at", "price_usd"))
        ),
        taker=last_seen(F.when(~is_inflow() & is_nonempty, outflow)),
    )
    has_overlap = is_nonempty & F.expr(
        "lot.ends_at > starts_at and taker.ends_at > starts_at"
    )
    matched_quantity = subtract(F.least("lot.ends_at", "taker.ends_at"), "starts_at")
    return (
        merged.rows.filter(has_overlap | ~is_inflow())
        .withColumn("outflow", F.when(is_inflow(), F.col("taker")).otherwise(outflow))
        .select(
            *POSITION,
            "outflow.tx_id",
            "outflow.tx_type",
            "outflow.occurred_at",
            "outflow.price_usd",
            F.when(has_overlap, matched_quantity).otherwise(0).alias("quantity"),
            F.when(has_overlap, F.col("lot.price_usd")).alias("lot_price"),
            F.when(has_overlap, F.col("lot.occurred_at")).alias("acquired_at"),
            coalesce_zero("uncovered").alias("uncovered"),
        )
    )


def fifo_realized_gains(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute proceeds, FIFO cost basis and realized gain for the portion of each outflow matched to lots."""
    return lot_matches(ledger, prices, _gains_by_outflow)


def _gains_by_outflow(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("tx_id", *POSITION, "tx_type", "price_usd")
        .agg(
            F.sum("quantity").alias("covered_amount"),
            total_value("quantity", "lot_price").alias("cost_usd"),
        )
        .withColumn("proceeds_usd", usd_value("covered_amount", "price_usd"))
        .select(
            "tx_id", *POSITION, "tx_type", "covered_amount", "proceeds_usd", "cost_usd"
        )
        .withColumn("gain_usd", subtract("proceeds_usd", "cost_usd", USD_SCALE))
    )


def open_lot_gains(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each open lot's remaining quantity and its unrealized gain at the latest price."""
    inventory = _build_inventory(_select_transactions(ledger)).running(
        used_up=highest(subtract("acquired", "held")), backwards=True
    )
    open_lots = materialize(
        inventory.rows.filter(
            is_inflow() & (F.col("acquired") > F.col("used_up"))
        ).select(
            "tx_id",
            *POSITION,
            F.col("occurred_at").alias("acquired_at"),
            F.least("amount", subtract("acquired", "used_up")).alias(
                "remaining_amount"
            ),
        )
    )
    lots_with_cost = with_price_as_of(open_lots, prices, "acquired_at").select(
        *open_lots.columns,
        usd_value("remaining_amount", coalesce_zero("price_usd")).alias("cost_usd"),
    )
    return (
        with_latest_price(lots_with_cost, prices)
        .select(
            *lots_with_cost.columns,
            usd_value("remaining_amount", "price_usd").alias("value_usd"),
        )
        .withColumn("gain_usd", subtract("value_usd", "cost_usd", USD_SCALE))
    )


def average_cost_basis(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each position's final quantity, moving average cost, and cost basis released by outflows.

    An outflow reduces all earlier purchases pro rata. The remaining fraction of a purchase's cost is therefore
    the product of the fractions retained after each later outflow, computed as a running sum of logarithms.
    """
    outflow_fraction = ratio("amount", "held_before")
    log_retained = (
        F.when(is_inflow(), 0.0)
        .when(F.col("held") == 0, float("-inf"))
        .when(outflow_fraction < 0.5, F.log1p(-outflow_fraction))
        .otherwise(F.log(ratio("held", "held_before")))
    )
    inventory = _build_priced_inventory(_select_transactions(ledger), prices).running(
        log_left=total(log_retained), backwards=True
    )
    cost = F.when(
        is_inflow(), F.col("amount").cast("double") * F.col("price_usd")
    ).otherwise(0.0)
    return (
        inventory.rows.groupBy(*POSITION)
        .agg(
            subtract(F.sum("signed_amount"), F.least(F.min("balance"), F.lit(0))).alias(
                "held_amount"
            ),
            F.sum(cost * F.exp("log_left")).alias("held_cost"),
            F.sum(cost * -F.expm1("log_left")).alias("released_cost_usd"),
        )
        .withColumn("average_cost_usd", F.try_divide("held_cost", "held_amount"))
        .select(*POSITION, "held_amount", "average_cost_usd", "released_cost_usd")
    )


def _select_transactions(ledger: DataFrame) -> DataFrame:
    return get_movements(ledger).select(
        "tx_id", *POSITION, "tx_type", "amount", "occurred_at"
    )


def _build_priced_inventory(
    txs: DataFrame, prices: DataFrame, whole: bool = False
) -> Timeline:
    priced = with_price_as_of(txs, prices).select(
        *txs.columns, coalesce_zero("price_usd").alias("price_usd")
    )
    return _build_inventory(priced, like=txs, whole=whole)


def _build_inventory(
    txs: DataFrame, like: DataFrame | None = None, whole: bool = False
) -> Timeline:
    """Add the cumulative ``acquired`` quantity and the quantity held before and after each transaction."""
    return (
        Timeline(with_signed_amount(txs), POSITION, TIME_ORDER, like, whole)
        .balances(
            "lowest_balance",
            balance="signed_amount",
            acquired=F.greatest("signed_amount", F.lit(0)),
        )
        .derive(unclamped=subtract("balance", F.least("lowest_balance", F.lit(0))))
        .derive(
            held=F.greatest("unclamped", F.lit(0)),
            held_before=subtract("unclamped", "signed_amount"),
        )
    )
