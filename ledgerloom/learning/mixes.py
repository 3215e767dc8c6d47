"""Portfolio allocation weights, normalized by total portfolio value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.analytics.risk import long_positions


def portfolio_allocations(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each user's allocation as ``mix``: each ``token`` and its ``share`` of portfolio value, largest first.

    The array has one entry per token held, so its length is bounded by the size of the token catalogue.
    """

    def to_allocation(position: Column) -> Column:
        return F.struct(
            position["token_symbol"].alias("token"),
            (-position["debit"] / F.col("total")).alias("share"),
        )

    sorted_positions = F.sort_array(
        F.collect_list(F.struct((-F.col("value")).alias("debit"), "token_symbol"))
    )
    return (
        long_positions(holdings, prices)
        .groupBy("user_id")
        .agg(sorted_positions.alias("positions"), F.sum("value").alias("total"))
        .select("user_id", F.transform("positions", to_allocation).alias("mix"))
    )


def squared_norm(allocation_col: str = "mix") -> Column:
    """Return the squared L2 norm of an allocation: the sum of its squared weights."""
    return F.aggregate(
        allocation_col,
        F.lit(0.0),
        lambda acc, entry: acc + entry["share"] * entry["share"],
    )
