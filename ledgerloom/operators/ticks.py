"""Resample sparse state changes to one row per tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.times import Ticks, instant


def forward_fill_ticks(
    states: DataFrame, keys: Sequence[str], ticks: Ticks
) -> DataFrame:
    """Forward-fill each row from its ``tick_no`` until the key's next row, or through the last tick.

    There must be at most one row per key and tick, which also bounds the window partition size.
    """
    next_tick = F.lead("tick_no", 1, ticks.count).over(
        Window.partitionBy(*keys).orderBy("tick_no")
    )
    intervals = states.withColumn("_until", next_tick - 1)
    return intervals.withColumn(
        "tick_no", F.explode(F.sequence("tick_no", "_until"))
    ).drop("_until")


def get_latest_by_tick(
    series: DataFrame, key_col: str, value_col: str, time_col: str, ticks: Ticks
) -> DataFrame:
    """Return each key's latest value and its timestamp as of every tick, regardless of age.

    Ticks before a key's first value produce no rows.
    """
    latest = (
        series.filter(F.col(time_col) <= instant(ticks.last))
        .groupBy(key_col, ticks.first_from(time_col).alias("tick_no"))
        .agg(
            F.max_by(value_col, time_col).alias(value_col),
            F.max(time_col).alias(time_col),
        )
    )
    return forward_fill_ticks(latest, [key_col], ticks)


def expand_to_ticks(df: DataFrame, ticks: Ticks, first: Column | int = 0) -> DataFrame:
    """Replicate static rows for every tick, starting at tick number ``first``."""
    return df.withColumn(
        "tick_no",
        F.explode(F.sequence(F.lit(first), F.lit(ticks.count - 1).cast("bigint"))),
    )
