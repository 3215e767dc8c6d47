"""Column expressions for transaction direction (inflow or outflow) and signed amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, to_column
from ledgerloom.functions.decimals import negate
from ledgerloom.tables import INFLOW_TYPES


def is_inflow(tx_type: ColumnOrName = "tx_type") -> Column:
    """Check whether the transaction type increases a holding. Staking counts as an outflow."""
    return to_column(tx_type).isin(*INFLOW_TYPES)


def signed_amount(
    tx_type: ColumnOrName = "tx_type", amount: ColumnOrName = "amount"
) -> Column:
    """Return the signed change a transaction makes to its holding, excluding fees."""
    return F.when(is_inflow(tx_type), to_column(amount)).otherwise(negate(amount))


def reversed_amount(tx_type: ColumnOrName, amount: ColumnOrName) -> Column:
    """Return the signed change to a holding when a transaction is reversed."""
    return F.when(is_inflow(tx_type), negate(amount)).otherwise(to_column(amount))
