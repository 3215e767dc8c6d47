"""Balance history and data quality checks for missing or duplicate transactions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import sum_where
from ledgerloom.functions.decimals import usd_value
from ledgerloom.functions.flows import is_inflow, reversed_amount
from ledgerloom.functions.times import instant
from ledgerloom.operators.frames import prepare_lookup_side
from ledgerloom.operators.holdings import get_movements
from ledgerloom.operators.prices import with_latest_price
from ledgerloom.operators.timeline import Timeline, last_seen, total
from ledgerloom.tables import MONTHLY_STATEMENTS, POSITION

TIME_ORDER = ["occurred_at", "tx_id"]


def running_balances(ledger: DataFrame) -> DataFrame:
    """Compute the running balance per user and token after each transaction."""
    return _build_balance_timeline(ledger).rows


def overdraft_episodes(ledger: DataFrame) -> DataFrame:
    """Find periods with a negative balance, which suggest unrecorded inflows."""
    is_overdrawn = F.col("balance") < 0
    was_overdrawn = F.col("balance") < F.col("signed_amount")
    first_tx_id = last_seen(F.when(is_overdrawn & ~was_overdrawn, F.col("tx_id")))
    return (
        _build_balance_timeline(ledger)
        .running(first_tx_id=first_tx_id)
        .rows.filter(is_overdrawn | was_overdrawn)
        .groupBy("first_tx_id", *POSITION)
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max(F.when(~is_overdrawn, F.col("occurred_at"))).alias("ended_at"),
            F.count_if(is_overdrawn).alias("tx_count"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def monthly_statements(
    ledger: DataFrame, prices: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute opening and closing balances, flows and closing value per position and month, even if inactive.

    Both inputs are pre-aggregated by month, with all history before ``first_month`` in one extra bucket.
    """
    first = F.lit(first_month.replace(day=1))
    last = F.lit(last_month.replace(day=1))

    def aggregate_by_month(
        df: DataFrame, time_col: str, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by ``own_month``, then explode each row to every statement month on or after it."""
        own_month = F.greatest(
            F.trunc(time_col, "month"), F.add_months(first, -1)
        ).alias("own_month")
        return (
            df.filter(F.col(time_col) < F.add_months(last, 1).cast("timestamp"))
            .groupBy(*keys, own_month)
            .agg(*aggregates)
            .withColumn(
                "month", F.explode(F.sequence(first, last, F.expr("interval 1 month")))
            )
            .filter("own_month <= month")
        )

    flows = aggregate_by_month(
        get_movements(ledger),
        "occurred_at",
        POSITION,
        F.sum("signed_amount").alias("net"),
        sum_where(is_inflow(), "amount").alias("inflow"),
        sum_where(~is_inflow(), "amount").alias("outflow"),
        F.count("*").alias("tx_count"),
    )
    in_month = F.col("own_month") == F.col("month")
    statements = flows.groupBy(*POSITION, "month").agg(
        sum_where(~in_month, "net").alias("opening"),
        *(
            sum_where(in_month, name).alias(name)
            for name in ("inflow", "outflow", "tx_count")
        ),
        F.sum("net").alias("closing"),
    )
    closing_prices = (
        aggregate_by_month(
            prices,
            "fetched_at",
            ["token_symbol"],
            F.max_by("price_usd", "fetched_at").alias("price_usd"),
        )
        .groupBy("token_symbol", "month")
        .agg(F.max_by("price_usd", "own_month").alias("price_usd"))
    )
    return (
        statements.join(
            prepare_lookup_side(closing_prices), ["token_symbol", "month"], "left"
        )
        .withColumn("closing_value_usd", usd_value("closing", "price_usd"))
        .select(*MONTHLY_STATEMENTS.columns)
    )


def late_entry_restatements(
    ledger: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return reported and restated amounts for holdings with late-arriving transactions at each cutoff."""
    is_late = (F.col("created_at") >= F.col("cutoff_at")).eqNullSafe(True)
    return (
        get_movements(ledger)
        .withColumn("cutoff_at", F.explode(F.array(*map(instant, cutoffs))))
        .filter("occurred_at < cutoff_at")
        .groupBy("cutoff_at", *POSITION)
        .agg(
            sum_where(~is_late, "signed_amount").alias("reported_amount"),
            F.sum("signed_amount").alias("restated_amount"),
            F.count_if(is_late).alias("late_rows"),
        )
        .filter("late_rows > 0")
    )


def staked_balances(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute staked balances, which are excluded from holdings and portfolio values."""
    staked_delta = F.when(
        F.col("tx_type").isin("STAKE", "UNSTAKE"), reversed_amount("tx_type", "amount")
    )
    balances = (
        get_movements(ledger)
        .groupBy(*POSITION)
        .agg(
            F.sum(staked_delta).alias("staked_amount"),
            F.sum("signed_amount").alias("liquid_amount"),
        )
        .filter("staked_amount is not null")
    )
    value = usd_value("staked_amount", "price_usd").alias("staked_value_usd")
    return with_latest_price(balances, prices).select(*balances.columns, value)


def suspected_double_imports(ledger: DataFrame) -> DataFrame:
    """Find imported rows without an external ID that duplicate a row from an earlier upload."""
    dedup_keys = [*POSITION, "tx_type", "amount", "occurred_at"]
    imported = get_movements(ledger).filter(
        "external_tx_id is null and source_file_id is not null"
    )
    earliest = F.min(
        F.struct(F.col("created_at").isNull(), "created_at", "tx_id", "source_file_id")
    )
    originals = (
        imported.groupBy(*dedup_keys)
        .agg(
            earliest.alias("original"),
            (F.min("source_file_id") < F.max("source_file_id")).alias("is_repeated"),
        )
        .filter("is_repeated")
    )
    return (
        imported.join(prepare_lookup_side(originals), dedup_keys)
        .filter("source_file_id != original.source_file_id")
        .selectExpr(
            "tx_id",
            "original.tx_id as original_tx_id",
            *POSITION,
            "source_file_id",
            "signed_amount as excess_amount",
        )
    )


def _build_balance_timeline(ledger: DataFrame) -> Timeline:
    movements = get_movements(ledger).select(
        "tx_id", *POSITION, "occurred_at", "signed_amount"
    )
    return Timeline(movements, POSITION, TIME_ORDER).running(
        balance=total("signed_amount")
    )
