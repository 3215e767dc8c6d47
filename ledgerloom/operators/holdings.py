"""Holdings: each user's net quantity of each token, fully recomputed or updated incrementally from changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, to_column, coalesce_zero
from ledgerloom.functions.decimals import AMOUNT_SCALE
from ledgerloom.functions.flows import is_inflow, reversed_amount, signed_amount
from ledgerloom.functions.times import Ticks, instant
from ledgerloom.operators.frames import (
    first_per_key,
    semi_join,
    materialize,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.ticks import forward_fill_ticks
from ledgerloom.tables import HOLDINGS, POSITION

_AMOUNT_LIMIT = 10.0 ** (38 - AMOUNT_SCALE)


def with_signed_amount(transactions: DataFrame) -> DataFrame:
    """Add ``signed_amount``, each transaction's effect on its holding. It is derived on read, so it cannot go stale."""
    return transactions.withColumn("signed_amount", signed_amount())


def get_movements(transactions: DataFrame) -> DataFrame:
    """Return the transactions that have both a user and a token, with their ``signed_amount``."""
    return with_signed_amount(
        transactions.filter("user_id is not null and token_symbol is not null")
    )


def compute_holdings(transactions: DataFrame) -> DataFrame:
    """Net all transactions per user and token, regardless of time. Zero and negative totals are kept."""
    return (
        get_movements(transactions)
        .groupBy(*POSITION)
        .agg(
            F.sum("signed_amount").alias("total_amount"),
            F.max("created_at").alias("updated_at"),
        )
    )


def compute_holdings_by_tick(
    transactions: DataFrame, ticks: Ticks, effective_at: ColumnOrName
) -> DataFrame:
    """Compute each holding at every tick from its first transaction onwards.

    Transactions are aggregated per tick before the shuffle, so a user has at most one row per
    token and tick, regardless of trading volume. The result is partitioned by user.
    """
    return forward_fill_ticks(
        compute_holdings_at_change_ticks(
            get_movements(transactions), ticks, effective_at
        ),
        POSITION,
        ticks,
    )


def compute_holdings_at_change_ticks(
    movements: DataFrame, ticks: Ticks, effective_at: ColumnOrName
) -> DataFrame:
    """Compute each holding only at the ticks where a ``signed_amount`` takes effect, partitioned by user."""
    tick_deltas = (
        movements.filter(to_column(effective_at) <= instant(ticks.last))
        .groupBy(*POSITION, ticks.first_from(effective_at).alias("tick_no"))
        .agg(F.sum("signed_amount").alias("total_amount"))
    )
    window = Window.partitionBy(*POSITION).orderBy("tick_no")
    return repartition_for_parallelism(tick_deltas, "user_id").withColumn(
        "total_amount", F.sum("total_amount").over(window)
    )


def get_user_holdings(
    holdings: DataFrame, user_id: str, token_symbol: str | None = None
) -> DataFrame:
    """Return one user's holdings, optionally for a single token. The filter is pushed down to the Parquet scan."""
    user_holdings = holdings.filter(F.col("user_id") == F.lit(user_id))
    return (
        user_holdings
        if token_symbol is None
        else user_holdings.filter(F.col("token_symbol") == token_symbol)
    )


def lookup_holdings(holdings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up holdings in bulk; a lookup with a null ``token_symbol`` matches all of the user's holdings.

    Each holding is keyed by both its token and null, so the join can use both columns and avoids
    a cross product of a user's lookups and holdings.
    """
    keyed_holdings = semi_join(holdings, lookups, ["user_id"]).select(
        *POSITION,
        "total_amount",
        F.explode(F.array("token_symbol", F.lit(None))).alias("_filed_under"),
    )
    renamed_lookups = lookups.withColumnsRenamed(
        {"user_id": "_user", "token_symbol": "_token"}
    )
    join_condition = (F.col("_user") == F.col("user_id")) & F.col("_token").eqNullSafe(
        F.col("_filed_under")
    )
    return renamed_lookups.join(keyed_holdings, join_condition).drop(
        "_user", "_token", "_filed_under"
    )


def apply_holding_inserts(holdings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add newly inserted transactions to the holdings."""
    deltas = get_movements(transactions).selectExpr(
        *POSITION, "signed_amount as total_amount", "created_at as updated_at"
    )
    return (
        union_by_name(holdings, deltas)
        .groupBy(*POSITION)
        .agg(
            F.sum("total_amount").alias("total_amount"),
            F.max("updated_at").alias("updated_at"),
        )
    )


def may_overflow(holdings: DataFrame, transactions: DataFrame) -> bool:
    """Return whether the largest holding plus all transaction amounts exceeds half the decimal limit.

    This cheap precheck almost always lets callers skip ``find_first_overflows``.
    """
    amount = F.col("amount").cast("double").alias("amount")
    magnitudes = union_by_name(
        holdings.selectExpr("abs(double(total_amount)) as held"),
        transactions.select(amount),
    )
    return (
        magnitudes.agg(
            coalesce_zero(F.max("held")) + coalesce_zero(F.sum("amount"))
        ).collect()[0][0]
        > _AMOUNT_LIMIT / 2
    )


def find_first_overflows(
    holdings: DataFrame, transactions: DataFrame, batch_cols: Sequence[str]
) -> DataFrame:
    """Find the transaction batches, such as files, that can be rejected immediately for overflowing a holding.

    Batches are applied in ``batch_cols`` order. A batch overflows if the cumulative inflows, or the cumulative
    outflows, up to that batch would take a holding out of its type's range. This is certain for a batch that
    overflows on its own, and otherwise for each user's first overflowing batch. Call again without the returned
    batches, since later ones may then fit.
    """
    flow_keys = [*POSITION, "is_inflow"]
    batch_totals = (
        get_movements(transactions)
        .groupBy(*batch_cols, *POSITION, is_inflow().alias("is_inflow"))
        .agg(F.try_sum("signed_amount").alias("own"))
        .join(holdings.select(*POSITION, "total_amount"), POSITION, "left")
    )

    def overflows(amount: Column) -> Column:
        scaled_operands = [
            F.concat(operand.cast("string"), F.lit(f"E{AMOUNT_SCALE}"))
            for operand in (amount, coalesce_zero("total_amount"))
        ]
        return F.try_add(
            *(text.cast("decimal(38,0)") for text in scaled_operands)
        ).isNull()

    standalone_overflows = batch_totals.filter(overflows(F.col("own"))).select(
        "user_id", *batch_cols
    )
    running_total = F.try_sum("own").over(
        Window.partitionBy(*flow_keys).orderBy(*batch_cols)
    )
    candidates = (
        batch_totals.groupBy(*flow_keys, "total_amount")
        .agg(F.try_sum("own").alias("all"))
        .filter(overflows(F.col("all")))
    )
    cumulative_overflows = (
        batch_totals.join(candidates, flow_keys, "left_semi")
        .join(standalone_overflows, "user_id", "left_anti")
        .withColumn("so_far", running_total)
        .filter(overflows(F.col("so_far")))
    )
    return (
        union_by_name(
            standalone_overflows,
            first_per_key(cumulative_overflows, ["user_id"], batch_cols),
        )
        .select(*batch_cols)
        .distinct()
    )


def prune_change_fields(changes: DataFrame) -> DataFrame:
    """Keep only the change fields that affect holdings, to reduce shuffle and storage size."""

    def prune_struct(row_col: str) -> Column:
        return F.struct(
            *(f"{row_col}.{name}" for name in (*POSITION, "tx_type", "amount"))
        ).alias(row_col)

    return changes.select(
        "seq", "changed_at", prune_struct("old_row"), prune_struct("new_row")
    )


def compute_holding_deltas(changes: DataFrame) -> DataFrame:
    """Convert each change into holding deltas that reverse the old row and apply the new row.

    ``is_removal`` marks an old row that is removed from its holding, by a delete or by an update to
    another user or token. Changes must be deduplicated.
    """

    def build_delta(row_col: str, delta: Column, is_removal: Column) -> Column:
        position_cols = (F.col(row_col)[name].alias(name) for name in POSITION)
        return F.struct(
            *position_cols, delta.alias("delta"), is_removal.alias("is_removal")
        )

    position_changed = ~F.expr(
        "old_row.user_id <=> new_row.user_id and old_row.token_symbol <=> new_row.token_symbol"
    )
    deltas = F.array(
        build_delta(
            "old_row",
            reversed_amount("old_row.tx_type", "old_row.amount"),
            position_changed,
        ),
        build_delta(
            "new_row", signed_amount("new_row.tx_type", "new_row.amount"), F.lit(False)
        ),
    )
    return changes.select("seq", "changed_at", F.inline(deltas)).dropna(subset=POSITION)


def compute_changed_holdings(
    holdings: DataFrame, changes: DataFrame, last_changes: DataFrame | None = None
) -> DataFrame:
    """Compute the new state of only the holdings affected by inserts, updates and deletes.

    A holding is ``removed`` if it is exactly zero and its last change is a removal. ``last_changes``
    holds ``last_seq``, ``updated_at`` and ``is_removal`` from earlier results; passing it makes the
    result independent of arrival order and batching.
    """
    column_mapping = {
        "delta": "total_amount",
        "seq": "last_seq",
        "changed_at": "updated_at",
    }
    deltas = compute_holding_deltas(changes).withColumnsRenamed(column_mapping)
    prior_state = holdings.select(*POSITION, "total_amount")
    if last_changes is not None:
        prior_state = union_by_name(prior_state, last_changes)
    merged = (
        union_by_name(deltas, semi_join(prior_state, deltas, POSITION))
        .groupBy(*POSITION)
        .agg(
            F.sum("total_amount").alias("total_amount"),
            F.max("last_seq").alias("last_seq"),
            *(
                F.max_by(name, "last_seq").alias(name)
                for name in ("updated_at", "is_removal")
            ),
        )
    )
    return merged.withColumn(
        "removed", (F.col("total_amount") == 0) & F.col("is_removal")
    )


def apply_holding_changes(holdings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all holdings after applying the changes, which must be deduplicated."""
    changed = materialize(compute_changed_holdings(holdings, changes))
    unchanged = holdings.join(changed.select(*POSITION), POSITION, "left_anti")
    return union_by_name(unchanged, changed.filter("not removed")).select(
        *HOLDINGS.columns
    )
