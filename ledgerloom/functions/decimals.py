"""Exact arithmetic on token amounts, decimal(38,18), and USD values, decimal(38,10).

When a result type needs a precision above 38, Spark silently reduces its scale: to 17 for the sum
of two amounts and to 6 for an amount times a price. These expressions avoid that precision loss.
They round half away from zero, and only where documented.

Products are computed in pips (ten-thousandths of a dollar), so Spark's minimum scale of 6
corresponds exactly to the 10 decimal places of a USD value.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, to_column, coalesce_zero
from ledgerloom.tables import AMOUNT, USD

AMOUNT_SCALE = 18
USD_SCALE = 10

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def add(left: ColumnOrName, right: ColumnOrName, scale: int = AMOUNT_SCALE) -> Column:
    """Return ``left + right`` for two decimal(38, scale) columns."""
    return _apply_decimal_op(operator.add, to_column(left), to_column(right), scale)


def subtract(
    left: ColumnOrName, right: ColumnOrName, scale: int = AMOUNT_SCALE
) -> Column:
    """Return ``left - right`` for two decimal(38, scale) columns."""
    return _apply_decimal_op(operator.sub, to_column(left), to_column(right), scale)


def negate(amount: ColumnOrName) -> Column:
    """Negate a positive amount exactly. Spark's unary minus preserves only 34 digits."""
    amount = to_column(amount)
    return F.when(amount < 10**16, -amount).otherwise(
        F.concat(F.lit("-"), amount.cast("string")).cast(AMOUNT)
    )


def usd_value(amount: ColumnOrName, price: ColumnOrName) -> Column:
    """Return ``amount * price`` in USD, rounded once to 10 decimal places."""
    return _to_dollars(to_column(amount) * _to_pips(price))


def total_value(amount: ColumnOrName, price: ColumnOrName) -> Column:
    """Sum ``amount * price`` exactly across rows and round once, returning 0 if no row has both values."""
    return round_exact_value(sum_exact_values(exact_value(amount, price)))


def exact_value(amount: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the unrounded ``amount * price`` as a struct that sorts in numeric order.

    ``head`` is the product in pips, rounded to 6 decimal places, and ``tail`` is the rounding
    residual. It depends only on the last 18 digits of each factor, whose product fits in 38 digits.
    """
    amount, pips = to_column(amount), _to_pips(price)
    # Decimal modulo is slow, so it is only a fallback for values that overflow the casts.
    narrow_amount = amount.try_cast("decimal(36,18)")
    low_amount = F.coalesce(
        narrow_amount - narrow_amount.cast("bigint").cast("decimal(18,0)"), amount % 1
    )
    low_pips = F.coalesce(
        pips.try_cast("decimal(18,6)"), (pips % 10**12).cast("decimal(18,6)")
    )
    low_product = low_amount.cast("decimal(18,18)") * low_pips
    return F.struct(
        (amount * pips).alias("head"),
        (low_product - low_product.cast("decimal(19,6)")).alias("tail"),
    )


def sum_exact_values(exact_values: ColumnOrName) -> Column:
    """Sum ``exact_value`` structs across rows without rounding, returning a struct with the same fields."""
    exact_values = to_column(exact_values)
    return F.struct(
        F.sum(exact_values["head"]).alias("head"),
        F.sum(exact_values["tail"]).alias("tail"),
    )


def round_exact_value(total: ColumnOrName) -> Column:
    """Convert an ``exact_value`` struct to USD, rounded once to 10 decimal places, or 0 if it is empty."""
    total = to_column(total)
    return coalesce_zero(_to_dollars(total["head"] + total["tail"]))


def exact_value_to_double(total: ColumnOrName) -> Column:
    """Convert an ``exact_value`` struct to USD as a double, preserving values too small for 10 decimal places."""
    total = to_column(total)
    return (total["head"].cast("double") + total["tail"].cast("double")) / 10_000


def percent_gain(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``(new - old) / old * 100`` rounded once to 6 places, or null on overflow or non-positive ``old``."""
    new_pips, old_pips = _to_pips(new), _to_pips(old)
    change = F.try_multiply(F.try_subtract(new_pips, old_pips), F.lit(100))
    return F.when(old_pips > 0, F.try_divide(change, old_pips).try_cast(USD))


def exceeds(value: ColumnOrName, factor: Decimal, base: ColumnOrName) -> Column:
    """Check ``value > factor * base`` exactly for two USD values, falling back to doubles on overflow."""
    numerator, denominator = factor.as_integer_ratio()
    value, base = _to_pips(value), _to_pips(base)
    exact_comparison = F.try_multiply(value, F.lit(denominator)) > F.try_multiply(
        base, F.lit(numerator)
    )
    return F.coalesce(
        exact_comparison, value.cast("double") > base.cast("double") * float(factor)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two decimals as doubles, since decimal division keeps only 6 decimal places."""
    return to_column(numerator).cast("double") / to_column(denominator).cast("double")


def ratio_sort_key(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Build a sort key for ratios of USD values where equal fractions tie, which doubles do not guarantee."""
    scaled_ratio = F.try_divide(
        F.try_multiply(to_column(numerator), F.lit(10**16)), to_column(denominator)
    )
    approx_ratio = F.coalesce(
        scaled_ratio.cast("double"), ratio(numerator, denominator) * 1e16
    )
    return F.struct(approx_ratio.alias("rough"), scaled_ratio.alias("fine"))


def parse_decimal(text: ColumnOrName, dtype: str) -> Column:
    """Parse digits with an optional sign, decimal point and exponent, rounding to ``dtype``; null if invalid.

    Extreme exponents are screened as doubles first, because rescaling ``1e-999999999`` would stall a task.
    """
    text = to_column(text)
    magnitude = F.abs(text.try_cast("double"))
    number = F.when(magnitude < 1e-40, F.lit(0).cast(dtype)).when(
        magnitude < 1e40, text.try_cast(dtype)
    )
    return F.when(text.rlike(_NUMBER_PATTERN), number)


def _apply_decimal_op(
    op: Callable[[Column, Column], Column], left: Column, right: Column, scale: int
) -> Column:
    """Apply ``op`` at precision 37 to leave room for a carry, using unscaled integers for rare larger operands."""
    narrow_type = f"decimal(37,{scale})"
    unscaled_result = op(
        _shift_decimal_point(left, scale, "decimal(38,0)"),
        _shift_decimal_point(right, scale, "decimal(38,0)"),
    )
    return F.coalesce(
        op(left.try_cast(narrow_type), right.try_cast(narrow_type)),
        _shift_decimal_point(unscaled_result, -scale, f"decimal(38,{scale})"),
    )


def _to_pips(dollars: ColumnOrName) -> Column:
    return to_column(dollars).cast(USD) * 10_000


def _to_dollars(pips: Column) -> Column:
    return F.coalesce(
        pips.try_cast("decimal(33,6)") * F.lit(Decimal("0.0001")),
        _shift_decimal_point(pips, -4, USD),
    )


def _shift_decimal_point(value: Column, places: int, dtype: str) -> Column:
    """Multiply by a power of ten via a string cast, which is slow but exact for all 38 digits."""
    return F.concat(value.cast("string"), F.lit(f"E{places}")).cast(dtype)
