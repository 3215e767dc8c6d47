"""Time or sequence number ranges that let jobs read and overwrite only part of a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, to_column
from ledgerloom.functions.times import DAY, instant, to_utc

Bound = datetime | date | int


@dataclass(frozen=True)
class Span:
    """An inclusive range from ``first`` to ``last``. A bound of None leaves that side unbounded."""

    first: Bound | None = None
    last: Bound | None = None

    @property
    def lasts_at_most_a_day(self) -> bool:
        has_time_bounds = isinstance(self.first, date) and isinstance(self.last, date)
        return has_time_bounds and to_utc(self.last) - to_utc(self.first) <= DAY

    def contains(
        self,
        value: ColumnOrName,
        convert: Callable[[Column], Column] = lambda bound: bound,
    ) -> Column:
        """Check whether ``value`` is in range after applying the order-preserving ``convert`` to each bound."""
        meets_lower_bound = (
            F.lit(True)
            if self.first is None
            else to_column(value) >= convert(_bound_to_literal(self.first))
        )
        return (
            meets_lower_bound
            if self.last is None
            else meets_lower_bound
            & (to_column(value) <= convert(_bound_to_literal(self.last)))
        )


def _bound_to_literal(bound: Bound) -> Column:
    return instant(bound) if isinstance(bound, date) else F.lit(bound)
