"""Timestamp utilities, ISO 8601 parsing and fixed-interval ticks. Nothing here reads the system clock."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_ISO_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def to_utc(moment: date | datetime) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def to_micros(value: date | datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a date or datetime to microseconds since the Unix epoch."""
    return (
        value if isinstance(value, timedelta) else to_utc(value) - EPOCH
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def month_ends(start_date: date, end_date: date) -> list[datetime]:
    """Return the exclusive end (midnight UTC) of each month from ``start_date`` through ``end_date``."""
    months = range(
        start_date.year * 12 + start_date.month, end_date.year * 12 + end_date.month + 1
    )
    return [to_utc(date(month // 12, month % 12 + 1, 1)) for month in months]


def instant(moment: date | datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def period_index(
    timestamp: ColumnOrName, interval: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``. Period 0 starts at ``origin``."""
    elapsed = F.unix_micros(timestamp) - to_micros(origin)
    width = F.lit(to_micros(interval))
    return F.call_function("div", elapsed - F.pmod(elapsed, width), width)


def parse_time(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp, falling back to ``extra_formats``. Return null if no format matches.

    A plain cast is both too lenient (it parses ``12:00:00`` as today) and too strict (it requires seconds
    before a zone offset).
    """
    text = to_column(text)
    with_seconds = F.regexp_replace(text, r"\A(.{13}:\d\d)(?=[Z+-])", "$1:00")
    iso = F.when(text.rlike(_ISO_PATTERN), with_seconds.try_cast("timestamp"))
    return F.coalesce(
        iso, *(F.try_to_timestamp(text, F.lit(pattern)) for pattern in extra_formats)
    )


@dataclass(frozen=True)
class Ticks:
    """A zero-indexed sequence of timestamps ``start``, ``start + step``, ... up to and including ``end``."""

    start: datetime
    end: datetime
    step: timedelta

    def __post_init__(self) -> None:
        if self.step <= timedelta(0) or to_utc(self.end) < to_utc(self.start):
            raise ValueError(
                "ticks need a positive step and an end that is not before the start"
            )

    @classmethod
    def endless(cls, now: datetime, step: timedelta) -> Ticks:
        """Return unbounded, epoch-aligned ticks, starting from the last one at or before ``now``."""
        return cls(to_utc(now) - (to_utc(now) - EPOCH) % step, to_utc(date.max), step)

    @property
    def count(self) -> int:
        return (to_utc(self.end) - to_utc(self.start)) // self.step + 1

    @property
    def last(self) -> datetime:
        return to_utc(self.start) + (self.count - 1) * self.step

    def between(self, earliest: datetime, latest: datetime) -> Ticks | None:
        """Return the ticks in the inclusive range, or None if there are none."""
        offset = max(0, -((to_utc(self.start) - to_utc(earliest)) // self.step))
        start = to_utc(self.start) + offset * self.step
        end = min(to_utc(self.end), to_utc(latest))
        return Ticks(start, end, self.step) if start <= end else None

    def time_of(self, tick_index: ColumnOrName = "tick_no") -> Column:
        return F.timestamp_micros(
            to_column(tick_index).cast("bigint") * to_micros(self.step)
            + to_micros(self.start)
        )

    def first_from(self, timestamp: ColumnOrName) -> Column:
        """Return the index of the first tick at or after ``timestamp``."""
        return F.greatest(
            period_index(timestamp, self.step, to_utc(self.start) + MICROSECOND) + 1,
            F.lit(0),
        )

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return whether ``timestamp`` falls exactly on one of the ticks."""
        is_aligned = (F.unix_micros(timestamp) - to_micros(self.start)) % to_micros(
            self.step
        ) == 0
        return (
            to_column(timestamp).between(instant(self.start), instant(self.last))
            & is_aligned
        )
