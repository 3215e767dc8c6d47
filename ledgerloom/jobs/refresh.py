"""Scheduled jobs for portfolio valuation, leaderboard snapshots and history maintenance."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.spans import Span
from ledgerloom.functions.times import (
    DAY,
    MICROSECOND,
    Ticks,
    from_micros,
    instant,
    to_micros,
    to_utc,
)
from ledgerloom.jobs.prices import (
    current_prices,
    ingest_price_payloads,
    read_as_of_candidates,
)
from ledgerloom.jobs.transactions import process_uploads, waiting_uploads
from ledgerloom.operators import leaderboard, valuation
from ledgerloom.operators.frames import materialize, get_column_span, union_by_name
from ledgerloom.sources.warehouse import Transaction, Snapshot, Warehouse
from ledgerloom.tables import (
    BASELINE_VALUES,
    HOLDINGS,
    LATEST_VALUES,
    LEADERBOARD_SNAPSHOTS,
    LEDGER,
    OPENING_VALUES,
    TOKEN_PRICES,
    VALUE_HISTORY,
    Table,
)

VALUATION_INTERVAL = timedelta(minutes=15)
SNAPSHOT_INTERVAL = timedelta(minutes=30)

# Watermark keys: latest valuation, baseline cutoff, last downsampling cutoff and schedule start.
_VALUED_UNTIL = "valued_until"
_BASELINES_AT = "baselines_at"
_COMPACTED_UNTIL = "thinned_until"
_SCHEDULED_FROM = "scheduled_from"

log = logging.getLogger(__name__)


def refresh_portfolio_values(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Value all portfolios at the latest prices, append to the history, and update latest values and gains.

    Nothing is updated if ``as_of`` is at or before the valuation watermark. Returns the
    users whose gain overflows its column and was set to null.
    """
    with warehouse.transaction() as txn:
        if to_utc(as_of) <= _get_valuation_watermark(txn):
            log.info("portfolios are already valued up to %s", as_of)
        else:
            _update_baselines(txn, to_utc(as_of) - DAY)
            values = valuation.portfolio_values(txn.read(HOLDINGS), current_prices(txn))
            values = append_value_history(txn, values, as_of)
            latest = valuation.upsert_latest_values(txn.read(LATEST_VALUES), values)
            baselines = valuation.as_baselines(txn.read(BASELINE_VALUES))
            txn.replace(LATEST_VALUES, valuation.with_gain(latest, baselines))
            txn.marks[_VALUED_UNTIL] = to_micros(as_of)
    baselines = valuation.as_baselines(txn.read(BASELINE_VALUES))
    return valuation.find_gain_overflows(txn.read(LATEST_VALUES), baselines)


def append_value_history(
    txn: Transaction, values: DataFrame, as_of: datetime
) -> DataFrame:
    """Write one run's values, overwriting any existing rows at ``as_of``, and return the written rows."""
    txn.replace_span(
        VALUE_HISTORY,
        values.withColumn("calculated_at", instant(as_of)),
        Span(as_of, as_of),
    )
    return txn.last_written(VALUE_HISTORY)


def snapshot_leaderboard(warehouse: Warehouse, snapshot_at: datetime) -> None:
    """Write a leaderboard snapshot of the latest values, unless it is empty or one exists at ``snapshot_at``."""
    with warehouse.transaction() as txn:
        if _is_snapshot_missing(txn, snapshot_at):
            rankings = leaderboard.take_snapshot(txn.read(LATEST_VALUES), snapshot_at)
            txn.append(LEADERBOARD_SNAPSHOTS, rankings, Span(snapshot_at, snapshot_at))


def read_latest_leaderboard(warehouse: Warehouse) -> DataFrame:
    """Return the latest leaderboard snapshot from the most recent non-empty date partition."""
    snapshot = warehouse.version()
    partitions = snapshot.stored_partitions(LEADERBOARD_SNAPSHOTS)
    leaderboards = snapshot.read(
        LEADERBOARD_SNAPSHOTS, frozenset([max(partitions)]) if partitions else None
    )
    return leaderboard.get_current_leaderboard(leaderboards)


def run_refresh_cycle(
    warehouse: Warehouse, payloads: DataFrame, as_of: datetime
) -> DataFrame:
    """Ingest new prices, revalue portfolios, then snapshot and return the current leaderboard.

    Each stage commits separately, so a restart skips completed work.
    """
    ingest_price_payloads(warehouse, payloads)
    refresh_portfolio_values(warehouse, as_of)
    snapshot_leaderboard(warehouse, as_of)
    return read_latest_leaderboard(warehouse)


def get_or_create_schedule(warehouse: Warehouse, now: datetime) -> Ticks:
    """Return the valuation schedule. The first call persists its start, so a restart catches up on missed ticks."""
    with warehouse.transaction() as txn:
        start = txn.marks.setdefault(_SCHEDULED_FROM, to_micros(now))
    return Ticks.endless(from_micros(start), VALUATION_INTERVAL)


def run_due_ticks(
    warehouse: Warehouse,
    schedule: Ticks,
    until: datetime,
    late: DataFrame | None = None,
) -> None:
    """Value the stored holdings at every unprocessed tick up to ``until``, in a single query plan.

    Each tick uses prices as of its timestamp. ``late`` holds the ``token_symbol`` and ``fetched_at`` of
    late-arriving prices: only holders of those tokens are revalued at past ticks, and the snapshots are reranked.
    """
    with warehouse.transaction() as txn:
        watermark = _get_valuation_watermark(txn)
        late_span = late and get_column_span(late, "fetched_at")
        ticks = schedule.between(
            late_span.first if late_span else watermark + MICROSECOND,
            max(watermark, to_utc(until)),
        )
        if ticks is None:
            return
        holdings, since = txn.read(HOLDINGS).drop("updated_at"), instant(
            watermark + MICROSECOND
        )
        if late_span:
            with_late_prices = holdings.join(late, "token_symbol", "left")
            holders = materialize(
                with_late_prices.groupBy("user_id").agg(
                    F.min("fetched_at").alias("since")
                )
            )
            since = F.least("since", since)
            # Materialize so this join's sorts do not run in the tasks that hold the values for all ticks.
            holdings = materialize(
                holdings.join(holders.dropna(), "user_id", "left").filter(
                    since <= instant(ticks.last)
                )
            )
            holders = holders.filter(since <= instant(ticks.last))
        else:
            holders = holdings.select("user_id").distinct()
        prices = union_by_name(
            read_as_of_candidates(
                txn, TOKEN_PRICES, current_prices(txn), "token_symbol", ticks.start
            ),
            txn.read(TOKEN_PRICES, Span(ticks.start, ticks.last)),
        )
        values = valuation.revalue_at_ticks(
            holdings, prices, ticks, ticks.first_from(since)
        )
        first_valued = holders.select(
            "user_id", ticks.first_from(since).alias("valued_from")
        )
        record_ticks(txn, values, ticks, first_valued, every_tick=False)


def record_ticks(
    txn: Transaction,
    values: DataFrame,
    ticks: Ticks,
    first_valued: DataFrame | None = None,
    every_tick: bool = True,
) -> DataFrame:
    """Write the value history, latest values and half-hourly leaderboard snapshots for a range of ticks.

    ``values`` must cover every tick from each user's first. Pass the result of ``get_first_valued_ticks`` as
    ``first_valued`` if available. At reprocessed ticks, users without a new value keep their existing one. Returns
    the latest values at each tick if ``every_tick`` is set, otherwise only at snapshot times and the last tick.
    """
    watermark = _get_valuation_watermark(txn)
    span = Span(ticks.start, ticks.last)
    is_reprocessing = to_utc(ticks.start) <= watermark
    is_on_tick = ticks.contains("calculated_at")
    if not txn.has(OPENING_VALUES):
        txn.replace(OPENING_VALUES, txn.read(LATEST_VALUES))
    _update_baselines(txn, ticks.start - DAY)
    existing_values = (
        txn.read(VALUE_HISTORY, span).filter(is_on_tick) if is_reprocessing else None
    )
    _replace_ticks(txn, VALUE_HISTORY, values, ticks, is_on_tick, watermark)
    values = txn.last_written(VALUE_HISTORY)
    first_valued = first_valued or valuation.get_first_valued_ticks(values, ticks)
    revalued_users = first_valued.select(
        F.col("user_id").alias("redone"), ticks.time_of("valued_from").alias("since")
    )
    if is_reprocessing:
        is_revalued = F.expr("user_id = redone and calculated_at >= since")
        txn.append(
            VALUE_HISTORY,
            existing_values.join(revalued_users, is_revalued, "left_anti"),
            span,
        )
    prior_day_values = txn.read(
        VALUE_HISTORY, Span(ticks.start - DAY + MICROSECOND, ticks.last - DAY)
    )

    # A reprocessed tick must not inherit the gain computed at a later tick.
    opening_gains = txn.read(OPENING_VALUES).select("user_id", "pct_gain_24h")
    last_values = txn.read(LATEST_VALUES).drop("pct_gain_24h")
    latest = last_values.join(opening_gains, "user_id", "left")
    history = union_by_name(txn.read(BASELINE_VALUES), prior_day_values)

    def is_output_tick(timestamp_col: str) -> Column:
        return (
            F.lit(every_tick)
            | _is_snapshot_time(timestamp_col)
            | (F.col(timestamp_col) == instant(ticks.last))
        )

    output_values = values.filter(is_output_tick("calculated_at"))
    states = valuation.compute_latest_values_by_tick(
        latest, output_values, history, ticks, first_valued=first_valued
    )
    is_new = (F.col("tick_at") > instant(watermark)) | (
        F.col("tick_at") == F.col("calculated_at")
    )
    states = materialize(states.filter(is_output_tick("tick_at") & is_new))

    last_states = states.filter(F.col("tick_at") == instant(ticks.last))
    if ticks.last > watermark:
        txn.replace(LATEST_VALUES, last_states)
        txn.marks[_VALUED_UNTIL] = to_micros(ticks.last)
    elif ticks.last == watermark:
        txn.upsert(LATEST_VALUES, materialize(last_states))

    is_snapshot_tick = ticks.contains("snapshot_at") & _is_snapshot_time("snapshot_at")
    leaderboards = states.withColumnRenamed("tick_at", "snapshot_at").filter(
        is_snapshot_tick
    )
    if is_reprocessing:
        stored = txn.read(LEADERBOARD_SNAPSHOTS, span).filter(is_snapshot_tick)
        # Besides the new values, the leaderboards include each latest value at its own timestamp and all new ticks.
        carried_forward = last_values.select(
            F.col("user_id").alias("redone"), "calculated_at"
        )
        covered_users = union_by_name(
            revalued_users,
            carried_forward.withColumn("since", instant(watermark + MICROSECOND)),
        )
        is_covered = F.expr(
            "user_id = redone and (snapshot_at >= since or snapshot_at = calculated_at)"
        )
        leaderboards = union_by_name(
            leaderboards,
            materialize(
                stored.drop("rank").join(covered_users, is_covered, "left_anti")
            ),
        )
    ranked = leaderboard.rank_portfolios(
        leaderboards, per="snapshot_at", users=txn.read(LATEST_VALUES).count()
    )
    _replace_ticks(
        txn, LEADERBOARD_SNAPSHOTS, ranked, ticks, is_snapshot_tick, watermark
    )
    return states


def find_late_prices(
    snapshot: Snapshot, new_prices: DataFrame, fetch_span: Span, schedule: Ticks
) -> DataFrame | None:
    """Return each token's earliest new price that a processed tick should have used, or None if none are late.

    A late-arriving price affects a valuation only if it is the token's latest price as of some tick.
    """
    watermark = _get_valuation_watermark(snapshot)
    if watermark < fetch_span.first:
        return None
    last_before_tick = (
        snapshot.read(TOKEN_PRICES, Span(fetch_span.first, watermark))
        .groupBy("token_symbol", schedule.first_from("fetched_at"))
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    late_prices = last_before_tick.join(new_prices, TOKEN_PRICES.key, "left_semi")
    return materialize(
        late_prices.groupBy("token_symbol").agg(F.min("fetched_at").alias("fetched_at"))
    )


def backfill_snapshot_series(warehouse: Warehouse, ticks: Ticks) -> None:
    """Backfill the value history and leaderboard snapshots at the given ticks. Other timestamps are unchanged."""
    span = Span(ticks.start, ticks.last)
    with warehouse.transaction() as txn:
        series = materialize(
            valuation.compute_value_series(
                txn.read(LEDGER), txn.read(TOKEN_PRICES), ticks
            )
        )
        history = series.withColumnRenamed("tick_at", "calculated_at")
        txn.replace_span(
            VALUE_HISTORY, history, span, only=ticks.contains("calculated_at")
        )
        txn.marks.pop(_BASELINES_AT, None)
        txn.marks.pop(_COMPACTED_UNTIL, None)
        leaderboards = leaderboard.rank_portfolios(
            series.withColumnRenamed("tick_at", "snapshot_at"), per="snapshot_at"
        )
        txn.replace_span(
            LEADERBOARD_SNAPSHOTS,
            leaderboards,
            span,
            only=ticks.contains("snapshot_at"),
        )


def compact_value_history(warehouse: Warehouse, as_of: datetime) -> None:
    """Downsample the history to weekly values, preserving the lookback window for gains from ``as_of`` onward.

    Only the weeks since the last compaction are read, and only date partitions with deleted rows are rewritten.
    """
    with warehouse.transaction() as txn:
        cutoff = to_utc(as_of) - DAY
        previous_cutoff = txn.marks.get(_COMPACTED_UNTIL)
        recent = txn.read(
            VALUE_HISTORY,
            Span(previous_cutoff and from_micros(previous_cutoff) - 7 * DAY, cutoff),
        )
        rows_to_delete = recent.join(
            valuation.thin_history(recent, cutoff), VALUE_HISTORY.key, "left_anti"
        )
        txn.upsert(VALUE_HISTORY, materialize(rows_to_delete), deleted=F.lit(True))
        txn.marks[_COMPACTED_UNTIL] = to_micros(cutoff)


def import_and_rerank(
    warehouse: Warehouse, uploads: DataFrame, as_of: datetime
) -> DataFrame:
    """Import uploads and snapshot the new leaderboard in one commit. Return each holder's value and rank changes."""

    def compute_rankings(txn: Transaction) -> DataFrame:
        values = valuation.portfolio_values(txn.read(HOLDINGS), current_prices(txn))
        return leaderboard.rank_portfolios(materialize(values))

    with warehouse.transaction(keep_pins=True) as txn:
        before = compute_rankings(txn).selectExpr(
            "user_id", "total_value_usd as value_before_usd", "rank as rank_before"
        )
        pending = waiting_uploads(txn, uploads)
        as_of_span = Span(as_of, as_of)
        inserted_rows = (
            pending if pending.isEmpty() else process_uploads(txn, pending, as_of_span)
        )
        after = compute_rankings(txn)
        if _is_snapshot_missing(txn, as_of):
            gains = txn.read(LATEST_VALUES).select("user_id", "pct_gain_24h")
            rankings = after.join(gains, "user_id", "left").withColumn(
                "snapshot_at", instant(as_of)
            )
            txn.append(LEADERBOARD_SNAPSHOTS, rankings, as_of_span)
        insert_counts = inserted_rows.groupBy("user_id").agg(
            F.count("*").alias("inserted_rows")
        )

    return (
        after.join(before, "user_id", "left")
        .join(insert_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(inserted_rows, 0) as inserted_rows",
            "value_before_usd",
            "total_value_usd as value_after_usd",
            "rank_before",
            "rank as rank_after",
        )
    )


def _replace_ticks(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    ticks: Ticks,
    predicate: Column,
    watermark: datetime,
) -> None:
    """Overwrite rows at the ticks matching ``predicate``. Skip partition discovery if all are already processed."""
    timestamps = txn.spark.range(ticks.count, numPartitions=1).select(
        ticks.time_of("id").alias(table.partitioned_by)
    )
    partitions = (
        txn.partitions(table, timestamps.filter(predicate))
        if ticks.last <= watermark
        else None
    )
    txn.replace_span(table, df, Span(ticks.start, ticks.last), predicate, partitions)


def _is_snapshot_time(timestamp_col: str) -> Column:
    return F.unix_micros(timestamp_col) % to_micros(SNAPSHOT_INTERVAL) == 0


def _update_baselines(txn: Transaction, cutoff: datetime) -> None:
    """Store each user's latest value at or before ``cutoff``.

    Advancing the cutoff reads only the history since the previous one, so the cost of a valuation
    scales with the number of users rather than the length of their history.
    """
    previous_cutoff = txn.marks.get(_BASELINES_AT)
    if previous_cutoff is None:
        history = txn.read(VALUE_HISTORY, Span(last=cutoff))
    elif previous_cutoff > to_micros(cutoff):
        history = read_as_of_candidates(
            txn, VALUE_HISTORY, txn.read(BASELINE_VALUES), "user_id", cutoff
        )
    else:
        history = union_by_name(
            txn.read(BASELINE_VALUES),
            txn.read(VALUE_HISTORY, Span(from_micros(previous_cutoff), cutoff)),
        )
    txn.replace(BASELINE_VALUES, valuation.get_values_as_of(history, cutoff))
    txn.marks[_BASELINES_AT] = to_micros(cutoff)


def _get_valuation_watermark(snapshot: Snapshot) -> datetime:
    return from_micros(snapshot.marks.get(_VALUED_UNTIL, -1))


def _is_snapshot_missing(snapshot: Snapshot, snapshot_at: datetime) -> bool:
    return snapshot.read(
        LEADERBOARD_SNAPSHOTS, Span(snapshot_at, snapshot_at)
    ).isEmpty()
