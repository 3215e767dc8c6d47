"""USD valuation of holdings, value history and gains."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.decimals import (
    USD_SCALE,
    percent_gain,
    subtract,
    total_value,
    usd_value,
)
from ledgerloom.functions.times import DAY, Ticks, instant, to_utc
from ledgerloom.operators.frames import (
    materialize,
    repartition_for_parallelism,
    union_by_name,
)
from ledgerloom.operators.holdings import (
    compute_holdings_at_change_ticks,
    compute_holdings_by_tick,
    get_movements,
)
from ledgerloom.operators.prices import (
    get_prices_by_tick,
    with_latest_price,
    with_prices_at,
)
from ledgerloom.operators.ticks import (
    expand_to_ticks,
    get_latest_by_tick,
    forward_fill_ticks,
)
from ledgerloom.operators.timeline import as_of_join
from ledgerloom.tables import LATEST_VALUES, POSITION, VALUE_HISTORY


def value_positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Value each holding at its token's latest price. Unpriced holdings are kept with a null value."""
    return with_latest_price(holdings, prices).select(
        *POSITION,
        "total_amount",
        "price_usd",
        usd_value("total_amount", "price_usd").alias("value_usd"),
    )


def portfolio_values(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each user's portfolio value at the latest prices, rounded once. Unpriced holdings count as 0."""
    return (
        with_latest_price(holdings, prices)
        .groupBy("user_id")
        .agg(total_value("total_amount", "price_usd").alias("total_value_usd"))
    )


def get_values_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's latest stored value at or before ``as_of``, with no staleness limit."""
    return (
        history.filter(F.col("calculated_at") <= instant(as_of))
        .groupBy("user_id")
        .agg(*_latest_value_aggregates())
    )


def baseline_values(
    history: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return the baseline values used to compute gains at ``as_of``."""
    return as_baselines(get_values_as_of(history, to_utc(as_of) - lookback))


def as_baselines(values: DataFrame) -> DataFrame:
    """Rename the value history columns to match the baseline schema."""
    return values.selectExpr(
        "user_id", "calculated_at as baseline_at", "total_value_usd as baseline_usd"
    )


def upsert_latest_values(latest_values: DataFrame, values: DataFrame) -> DataFrame:
    """Upsert values and their timestamps by user, preserving existing gains and users with no new value."""
    merged = latest_values.alias("old").join(values.alias("new"), "user_id", "full")
    return merged.selectExpr(
        "user_id",
        "coalesce(new.total_value_usd, old.total_value_usd) as total_value_usd",
        "old.pct_gain_24h",
        "coalesce(new.calculated_at, old.calculated_at) as calculated_at",
    )


def with_gain(latest_values: DataFrame, baselines: DataFrame) -> DataFrame:
    """Update ``pct_gain_24h``. A non-positive baseline yields null; a missing baseline leaves the gain unchanged."""
    joined = latest_values.join(baselines, "user_id", "left")
    return joined.withColumn("pct_gain_24h", _gain_or_previous()).select(
        *LATEST_VALUES.columns
    )


def find_gain_overflows(latest_values: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the users whose gain is null only because it overflows the column type."""
    overflows = latest_values.filter("pct_gain_24h is null").join(
        baselines.filter("baseline_usd > 0"), "user_id"
    )
    return overflows.select("user_id", "total_value_usd", "baseline_usd")


def compute_gain_history(history: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute the baseline, USD change and percentage gain for every stored value."""
    baselines = as_baselines(history)
    baseline_cutoff = F.col("calculated_at") - F.lit(lookback)
    return as_of_join(
        history, baselines, ["user_id"], baseline_cutoff, "baseline_at", "calculated_at"
    ).select(
        "user_id",
        "calculated_at",
        "baseline_at",
        "baseline_usd",
        subtract("total_value_usd", "baseline_usd", USD_SCALE).alias("change_usd"),
        percent_gain("total_value_usd", "baseline_usd").alias("pct_gain_24h"),
    )


def thin_history(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Downsample history at or before ``cutoff`` to the last value per user and week, keeping all later values."""
    is_recent = F.col("calculated_at") > instant(cutoff)
    weekly = (
        history.filter(~is_recent)
        .groupBy("user_id", F.date_trunc("week", "calculated_at").alias("week"))
        .agg(*_latest_value_aggregates())
    )
    return union_by_name(history.filter(is_recent), weekly.drop("week"))


def valuation_effective_time() -> Column:
    """Return when a transaction takes effect for valuations: its ingestion time, falling back to its event time."""
    return F.coalesce("created_at", "occurred_at")


def compute_values_from_ledger(
    ledger: DataFrame, prices: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Compute each portfolio's value at ``as_of``, its baseline one ``lookback`` earlier, and the percentage gain."""
    baseline_time = to_utc(as_of) - lookback
    positions = (
        get_movements(ledger)
        .filter(valuation_effective_time() <= instant(as_of))
        .groupBy(*POSITION)
        .agg(
            F.sum("signed_amount").alias("amount_now"),
            F.sum(
                F.when(
                    valuation_effective_time() <= instant(baseline_time),
                    F.col("signed_amount"),
                )
            ).alias("amount_then"),
        )
    )
    return (
        with_prices_at(positions, prices, price_now=as_of, price_then=baseline_time)
        .groupBy("user_id")
        .agg(
            total_value("amount_now", "price_now").alias("total_value_usd"),
            F.when(
                F.count("amount_then") > 0, total_value("amount_then", "price_then")
            ).alias("baseline_usd"),
        )
        .withColumn("pct_gain_24h", percent_gain("total_value_usd", "baseline_usd"))
    )


def compute_value_series(
    ledger: DataFrame, prices: DataFrame, ticks: Ticks, lookback: timedelta = DAY
) -> DataFrame:
    """Compute the point-in-time portfolio value and gain for every holder at every tick.

    Each user's series has no gaps after their first tick, so the baseline is a fixed-offset lag.
    """
    values = _values_by_tick(
        compute_holdings_by_tick(ledger, ticks, valuation_effective_time()),
        get_prices_by_tick(prices, ticks),
    )
    lookback_ticks = -(-lookback // ticks.step)
    baseline = F.lag("total_value_usd", lookback_ticks).over(
        Window.partitionBy("user_id").orderBy("tick_no")
    )
    return values.withColumn("baseline_usd", baseline).select(
        ticks.time_of().alias("tick_at"),
        "user_id",
        "total_value_usd",
        percent_gain("total_value_usd", "baseline_usd").alias("pct_gain_24h"),
    )


def revalue_at_ticks(
    holdings: DataFrame, prices: DataFrame, ticks: Ticks, first_tick: Column | int = 0
) -> DataFrame:
    """Build value history rows by repricing fixed holdings at every tick from each user's ``first_tick``."""
    positions = expand_to_ticks(
        repartition_for_parallelism(holdings, "user_id"), ticks, first_tick
    )
    return _as_history(
        _values_by_tick(positions, get_prices_by_tick(prices, ticks)), ticks
    )


def revalue_as_stored(amounts: DataFrame, prices: DataFrame, ticks: Ticks) -> DataFrame:
    """Build value history rows from the signed amounts and latest prices with ``stored_at`` at or before each tick.

    A portfolio is revalued only at ticks with a new price or a change to its holdings; other ticks are forward-filled.
    """
    token_window = Window.partitionBy("token_symbol").orderBy("tick_no")
    price_updates = materialize(
        prices.filter(F.col("stored_at") <= instant(ticks.last))
        .groupBy("token_symbol", ticks.first_from("stored_at").alias("tick_no"))
        .agg(F.max(F.struct("fetched_at", "price_usd")).alias("newest"))
        .select(
            "token_symbol",
            "tick_no",
            F.max("newest").over(token_window)["price_usd"].alias("price_usd"),
        )
    )
    price_update_ticks = F.lit(
        price_updates.agg(F.collect_set("tick_no")).first()[0]
    ).cast("array<bigint>")
    valuation_ticks = F.array_union(
        F.collect_set("tick_no").over(Window.partitionBy("user_id")), price_update_ticks
    )
    end_tick = F.lead("tick_no", 1, ticks.count).over(
        Window.partitionBy(*POSITION).orderBy("tick_no")
    )
    positions = (
        compute_holdings_at_change_ticks(amounts, ticks, "stored_at")
        .select(
            *POSITION,
            "total_amount",
            F.col("tick_no").alias("since"),
            end_tick.alias("until"),
            valuation_ticks.alias("due"),
        )
        .withColumn("tick_no", F.explode("due"))
        .filter("tick_no >= since and tick_no < until")
    )
    values = _values_by_tick(
        positions, forward_fill_ticks(price_updates, ["token_symbol"], ticks)
    )
    return _as_history(forward_fill_ticks(values, ["user_id"], ticks), ticks)


def get_first_valued_ticks(values: DataFrame, ticks: Ticks) -> DataFrame:
    """Return the index of each user's first tick with a value, as ``valued_from``."""
    return values.groupBy("user_id").agg(
        F.min(ticks.first_from("calculated_at")).alias("valued_from")
    )


def compute_latest_values_by_tick(
    latest_values: DataFrame,
    values: DataFrame,
    history: DataFrame,
    ticks: Ticks,
    lookback: timedelta = DAY,
    first_valued: DataFrame | None = None,
) -> DataFrame:
    """Compute a snapshot of the latest values after every tick in one batch, starting from ``latest_values``.

    ``values`` must cover each valued user at every tick from their first, and already be included in ``history``.
    Ticks have no sequential dependency: a gain is carried forward only until the user's first baseline,
    so a carried gain is always the one in ``latest_values``.

    If ``first_valued`` is provided (see ``get_first_valued_ticks``), ``values`` is read once and may omit unneeded ticks.
    """
    valued = values.select(
        *VALUE_HISTORY.columns, ticks.first_from("calculated_at").alias("tick_no")
    )
    # Each initial row seeds the gain at tick -1, and serves as the fallback until the user's first valuation.
    unvalued = (
        expand_to_ticks(
            latest_values.join(
                first_valued or get_first_valued_ticks(values, ticks), "user_id", "left"
            ),
            ticks,
            first=-1,
        )
        .filter("valued_from is null or tick_no < valued_from")
        .withColumn("pct_gain_24h", F.when(F.col("tick_no") < 0, F.col("pct_gain_24h")))
    )
    states = union_by_name(valued, unvalued).withColumn(
        "is_state", F.col("tick_no") >= 0
    )
    baseline_ticks = Ticks(
        to_utc(ticks.start) - lookback, ticks.last - lookback, ticks.step
    )
    baselines = as_baselines(
        history.filter(F.col("calculated_at") <= instant(baseline_ticks.last))
    )
    # Use a single per-user sort instead of joins on user and tick, each of which would require a full shuffle.
    user_window = Window.partitionBy("user_id").orderBy(
        "tick_no", "is_state", "baseline_at"
    )
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_by_name(
            baselines.withColumn("tick_no", baseline_ticks.first_from("baseline_at")),
            states,
        )
        .withColumns(
            {
                name: F.last(name, True).over(running_window)
                for name in ("pct_gain_24h", "baseline_usd")
            }
        )
        .filter("is_state")
        .withColumn("pct_gain_24h", _gain_or_previous())
        .select(ticks.time_of().alias("tick_at"), *LATEST_VALUES.columns)
    )


def _values_by_tick(positions: DataFrame, price_grid: DataFrame) -> DataFrame:
    return (
        positions.join(
            materialize(price_grid.drop("fetched_at")),
            ["token_symbol", "tick_no"],
            "left",
        )
        .groupBy("user_id", "tick_no")
        .agg(total_value("total_amount", "price_usd").alias("total_value_usd"))
    )


def _as_history(values: DataFrame, ticks: Ticks) -> DataFrame:
    return values.select(
        "user_id", "total_value_usd", ticks.time_of().alias("calculated_at")
    )


def _latest_value_aggregates() -> list[Column]:
    return [
        F.max_by("total_value_usd", "calculated_at").alias("total_value_usd"),
        F.max("calculated_at").alias("calculated_at"),
    ]


def _gain_or_previous() -> Column:
    has_baseline = F.col("baseline_usd").isNotNull()
    return F.when(
        has_baseline, percent_gain("total_value_usd", "baseline_usd")
    ).otherwise(F.col("pct_gain_24h"))
