from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerloom import Warehouse
from ledgerloom.functions.times import DAY, HOUR, Ticks
from ledgerloom.jobs import refresh
from ledgerloom.jobs.reports import write_monthly_statements
from ledgerloom.operators.leaderboard import (
    get_current_leaderboard,
    build_snapshot_series,
)
from ledgerloom.operators.valuation import (
    baseline_values,
    compute_latest_values_by_tick,
    thin_history,
)
from ledgerloom.tables import (
    HOLDINGS,
    LATEST_VALUES,
    LEADERBOARD_SNAPSHOTS,
    LEDGER,
    MONTHLY_STATEMENTS,
    OPENING_VALUES,
    PRICE_PAYLOADS,
    TOKEN_PRICES,
    VALUE_HISTORY,
)
from tests.builders import (
    BASE_TABLES,
    NOW,
    Stop,
    ago,
    populate_warehouse,
    make_df,
    collect_mapping,
    payload,
    price,
    collect_tuples,
    tx,
    value,
)
from tests.traffic import count_rows_read, count_shuffled_rows


def make_holding(user_id, token_symbol, amount):
    return user_id, token_symbol, Decimal(amount)


def test_refresh_computes_values_and_gains(warehouse):
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: [
                make_holding("up", "BTC", "0.004"),
                make_holding("up", "ETH", "0.2"),
                *(
                    make_holding(user, "UNPRICED", 1)
                    for user in ("new", "no baseline", "was zero")
                ),
            ],
            TOKEN_PRICES: [
                price("BTC", 50000, ago(days=1)),
                price("BTC", 60000, NOW),
                price("ETH", 2500, NOW),
            ],
            VALUE_HISTORY: [
                *(
                    value("up", usd, ago(hours=hours))
                    for usd, hours in [(1, 25), (600, 24), (2, 23)]
                ),
                value("was zero", 0, ago(days=2)),
                value("stale", 3, ago(days=30)),
            ],
            LATEST_VALUES: [
                value(user, 4, ago(hours=5), gain=7)
                for user in ("no baseline", "was zero", "stale")
            ],
        },
    )
    refresh.refresh_portfolio_values(warehouse, NOW)
    assert collect_mapping(warehouse.read(LATEST_VALUES), *LATEST_VALUES.columns) == {
        "up": (740, Decimal("23.333333"), NOW),
        "new": (0, None, NOW),
        "no baseline": (0, 7, NOW),
        "was zero": (0, None, NOW),
        "stale": (4, Decimal("33.333333"), ago(hours=5)),
    }
    assert warehouse.read(VALUE_HISTORY).count() == 5 + 4


def test_snapshots_are_idempotent_and_leaderboard_uses_latest(warehouse):
    populate_warehouse(warehouse, {LATEST_VALUES: [value("left since", 1, NOW)]})
    refresh.snapshot_leaderboard(warehouse, ago(hours=2))
    populate_warehouse(
        warehouse,
        {
            LATEST_VALUES: [
                value(user, usd, NOW)
                for user, usd in zip("abcde", (740, 740, 600, 0, -5))
            ]
        },
    )
    refresh.snapshot_leaderboard(warehouse, ago(hours=1))
    refresh.snapshot_leaderboard(warehouse, ago(hours=1))
    populate_warehouse(warehouse, {LATEST_VALUES: []})
    refresh.snapshot_leaderboard(warehouse, NOW)

    snapshots_df = warehouse.read(LEADERBOARD_SNAPSHOTS)
    assert snapshots_df.count() == 6
    assert collect_mapping(
        get_current_leaderboard(snapshots_df), "user_id", "rank"
    ) == dict(zip("abcde", (1, 1, 2, 3, 4)))


@pytest.mark.parametrize("stage", [1, 2, 3])
def test_refresh_cycle_recovers_from_failure_at_any_stage(
    warehouse, stop_at_commit, stage
):
    populate_warehouse(
        warehouse,
        {
            **BASE_TABLES,
            HOLDINGS: [make_holding("u1", "BTC", 2)],
            VALUE_HISTORY: [value("u1", 5, ago(days=1))],
        },
    )
    payloads_df = make_df(PRICE_PAYLOADS, [payload(1, '{"bitcoin":{"usd":5}}')])
    stop_at_commit(stage)
    with pytest.raises(Stop):
        refresh.run_refresh_cycle(warehouse, payloads_df, NOW)
    for _ in range(2):
        assert collect_tuples(
            refresh.run_refresh_cycle(warehouse, payloads_df, NOW)
        ) == [(NOW, "u1", 1, 10, 100)]
        assert warehouse.version().number == 4
    assert (
        warehouse.read(TOKEN_PRICES).count(),
        warehouse.read(VALUE_HISTORY).count(),
    ) == (1, 2)


def test_batched_ticks_match_sequential_ticks(spark, warehouse, tmp_path):
    tick_times = [ago(hours=hours) for hours in (36, 24, 12, 0)]
    quotes = [
        price("BTC", usd, tick_at) for usd, tick_at in zip((2, 0, 3, 5), tick_times)
    ]
    initial_tables = {
        HOLDINGS: [make_holding("u1", "BTC", 1), make_holding("u2", "BTC", 2)],
        VALUE_HISTORY: [value("stale", 2, ago(hours=40))],
        LATEST_VALUES: [
            value("u1", 9, ago(days=5), gain=7),
            value("stale", 3, ago(days=5), gain=8),
        ],
    }
    sequential_warehouse = Warehouse(spark, tmp_path / "in turn")
    populate_warehouse(sequential_warehouse, initial_tables)
    for count, tick_at in enumerate(tick_times, 1):
        populate_warehouse(sequential_warehouse, {TOKEN_PRICES: quotes[:count]})
        refresh.refresh_portfolio_values(sequential_warehouse, tick_at)
        refresh.snapshot_leaderboard(sequential_warehouse, tick_at)

    schedule = Ticks(tick_times[0], NOW, 12 * HOUR)
    populate_warehouse(warehouse, {**initial_tables, TOKEN_PRICES: quotes[1:]})
    refresh.run_due_ticks(warehouse, schedule, until=tick_times[2])
    populate_warehouse(warehouse, {TOKEN_PRICES: quotes})
    refresh.run_due_ticks(
        warehouse, schedule, until=NOW, late=make_df(TOKEN_PRICES, quotes[:1])
    )
    for table in (VALUE_HISTORY, LATEST_VALUES, LEADERBOARD_SNAPSHOTS):
        assert collect_tuples(warehouse.read(table)) == collect_tuples(
            sequential_warehouse.read(table)
        )


def test_15_minute_series_uses_24_hour_lookback():
    ledger_df = make_df(LEDGER, [tx("a", created_at=ago(hours=25))])
    prices_df = make_df(
        TOKEN_PRICES, [price("BTC", 3, ago(days=9)), price("BTC", 4, ago(hours=2))]
    )
    series_df = build_snapshot_series(
        ledger_df, prices_df, Ticks(ago(hours=30), NOW, timedelta(minutes=15))
    )
    expected_gains = {
        ago(minutes=15 * ticks_ago): Decimal("33.333333") if ticks_ago <= 4 else None
        for ticks_ago in range(101)
    }
    assert collect_mapping(series_df, "tick_at", "pct_gain_24h") == expected_gains


def test_backfill_overwrites_only_requested_ticks(warehouse):
    off_tick_value = value("u1", 99, ago(hours=30))
    populate_warehouse(
        warehouse,
        {
            LEDGER: [tx("a")],
            TOKEN_PRICES: [price("BTC", 1, ago(days=9))],
            VALUE_HISTORY: [off_tick_value],
        },
    )
    refresh.backfill_snapshot_series(warehouse, Ticks(ago(days=2), NOW, DAY))
    populate_warehouse(warehouse, {LEDGER: [tx("a", amount=2)]})
    refresh.backfill_snapshot_series(warehouse, Ticks(ago(days=2), ago(days=1), DAY))

    expected = {ago(days=2): 2, ago(days=1): 2, NOW: 1}
    assert (
        collect_mapping(
            warehouse.read(LEADERBOARD_SNAPSHOTS), "snapshot_at", "total_value_usd"
        )
        == expected
    )
    assert collect_mapping(
        warehouse.read(VALUE_HISTORY), "calculated_at", "total_value_usd"
    ) == {**expected, ago(hours=30): 99}


def test_statements_overwrite_only_requested_months(warehouse):
    february = date(2025, 2, 1)
    march = date(2025, 3, 1)
    populate_warehouse(warehouse, {LEDGER: [tx("a", occurred_at=ago(days=50))]})
    write_monthly_statements(warehouse, february, march)
    populate_warehouse(
        warehouse, {LEDGER: [tx("a", amount=2, occurred_at=ago(days=50))]}
    )
    write_monthly_statements(warehouse, march, march)
    assert collect_mapping(warehouse.read(MONTHLY_STATEMENTS), "month", "closing") == {
        february: 1,
        march: 2,
    }


def test_history_compaction_preserves_future_baselines(awkward):
    history_df = make_df(VALUE_HISTORY, awkward[VALUE_HISTORY])
    compacted_df = thin_history(history_df, ago(days=1))
    assert compacted_df.count() < history_df.count()
    assert collect_tuples(thin_history(compacted_df, ago(days=1))) == collect_tuples(
        compacted_df
    )
    for as_of in (NOW, NOW + 13 * HOUR):
        assert collect_tuples(baseline_values(compacted_df, as_of)) == collect_tuples(
            baseline_values(history_df, as_of)
        )


def test_baselines_advance_over_time_and_reflect_backfills(warehouse):
    def refresh_and_get_gain(hours_ago):
        refresh.refresh_portfolio_values(warehouse, ago(hours=hours_ago))
        return collect_tuples(warehouse.read(LATEST_VALUES), "pct_gain_24h")[0][0]

    history = [value("u1", 2, ago(days=9)), value("u1", 4, ago(hours=26))]
    initial_tables = {
        HOLDINGS: [make_holding("u1", "BTC", 8)],
        LEDGER: [tx("a")],
        TOKEN_PRICES: [price("BTC", 1, ago(days=9))],
    }
    populate_warehouse(warehouse, {**initial_tables, VALUE_HISTORY: history})
    assert [
        refresh_and_get_gain(4),
        refresh_and_get_gain(3),
        refresh_and_get_gain(2),
    ] == [300, 300, 100]
    refresh.backfill_snapshot_series(
        warehouse, Ticks(ago(hours=26), ago(hours=26), DAY)
    )
    assert refresh_and_get_gain(1) == 700


def test_schedule_start_persists_across_restarts(warehouse):
    for now in (ago(minutes=50), NOW):
        assert refresh.get_or_create_schedule(warehouse, now).start == ago(hours=1)


def test_gain_overflow_is_reported_without_blocking_other_users(warehouse):
    history = [value("whale", "0.01", ago(days=1)), value("u1", 1, ago(days=1))]
    holdings = [
        make_holding("whale", "BTC", "9e19"),
        make_holding("u1", "BTC", "0.00002"),
    ]
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: holdings,
            TOKEN_PRICES: [price("BTC", 100_000, NOW)],
            VALUE_HISTORY: history,
        },
    )
    assert collect_tuples(
        refresh.refresh_portfolio_values(warehouse, NOW), "user_id"
    ) == [("whale",)]
    assert collect_mapping(
        warehouse.read(LATEST_VALUES), "user_id", "pct_gain_24h"
    ) == {"whale": None, "u1": 100}


def test_subsequent_valuations_skip_old_price_files(warehouse):
    holdings = [make_holding("u1", "BTC", 2), make_holding("u1", "ETH", 1)]
    old_prices = [price("BTC", 1, ago(days=30)), price("ETH", 100, ago(days=30))]
    populate_warehouse(
        warehouse, {**BASE_TABLES, HOLDINGS: holdings, TOKEN_PRICES: old_prices}
    )
    refresh.refresh_portfolio_values(warehouse, ago(hours=3))
    # Deliberately corrupt the files so that any job that reads them again fails.
    for file in warehouse.read(TOKEN_PRICES).inputFiles():
        Path(urlparse(file).path).write_text("not Parquet")

    payloads_df = make_df(
        PRICE_PAYLOADS, [payload(1, '{"bitcoin":{"usd":5}}', ago(hours=2))]
    )
    refresh.run_refresh_cycle(warehouse, payloads_df, ago(hours=2))
    refresh.run_due_ticks(warehouse, Ticks(ago(hours=1), NOW, HOUR), until=NOW)
    assert collect_tuples(warehouse.read(VALUE_HISTORY), "total_value_usd") == [
        (102,),
        (110,),
        (110,),
        (110,),
    ]


def test_late_price_revalues_only_affected_holders_and_reranks_all_users(warehouse):
    schedule = Ticks(ago(hours=1), NOW, HOUR)
    quotes = [price("BTC", 1, ago(days=3)), price("ETH", 2, ago(days=3))]
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: [make_holding("u1", "BTC", 1), make_holding("u2", "ETH", 1)],
            TOKEN_PRICES: quotes,
        },
    )
    refresh.run_due_ticks(warehouse, schedule, until=NOW)
    late_quotes = [price("BTC", 3, ago(minutes=30))]
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: [make_holding("u1", "BTC", 1), make_holding("u2", "ETH", 50)],
            TOKEN_PRICES: quotes + late_quotes,
        },
    )
    refresh.run_due_ticks(
        warehouse, schedule, until=NOW, late=make_df(TOKEN_PRICES, late_quotes)
    )
    assert collect_tuples(
        warehouse.read(LEADERBOARD_SNAPSHOTS).drop("pct_gain_24h")
    ) == [
        (ago(hours=1), "u1", 2, 1),
        (ago(hours=1), "u2", 1, 2),
        (NOW, "u1", 1, 3),
        (NOW, "u2", 2, 2),
    ]
    assert collect_mapping(
        warehouse.read(LATEST_VALUES), "user_id", "total_value_usd"
    ) == {"u1": 3, "u2": 2}


def test_history_compaction_skips_already_compact_partitions(warehouse):
    populate_warehouse(
        warehouse,
        {VALUE_HISTORY: [value("u1", days, ago(days=days)) for days in (30, 4, 3, 0)]},
    )
    compact_partition, _, week_latest_partition, today_partition = (
        warehouse.version().folders(VALUE_HISTORY)
    )
    refresh.compact_value_history(warehouse, NOW)
    assert warehouse.version().folders(VALUE_HISTORY) == [
        compact_partition,
        week_latest_partition,
        today_partition,
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_multi_tick_gain_calculation_shuffles_values_once():
    ticks = Ticks(NOW, NOW + 19 * HOUR, HOUR)
    first_tick_by_user = {f"u{n}": 0 for n in range(10)} | {"late": 5}
    values = [
        value(user, 30, NOW + n * HOUR)
        for user, first_tick in first_tick_by_user.items()
        for n in range(first_tick, 20)
    ]
    history = [
        value("u0", usd, ago(hours=hours))
        for usd, hours in [(1, 40), (10, 30), (20, 14)]
    ]
    latest_df = make_df(LATEST_VALUES, [value("late", 7, ago(days=9), gain=4)])
    states_df = compute_latest_values_by_tick(
        latest_df,
        make_df(VALUE_HISTORY, values),
        make_df(VALUE_HISTORY, history),
        ticks,
    )

    assert count_shuffled_rows(states_df) < 1.25 * len(values)
    expected = {"u0": [(30, 200)] * 10 + [(30, 50)] * 10, "u1": [(30, None)] * 20}
    expected["late"] = [(7, 4)] * 5 + [(30, 4)] * 15
    for user, series in expected.items():
        actual = collect_mapping(
            states_df.filter(states_df.user_id == user),
            "tick_at",
            "total_value_usd",
            "pct_gain_24h",
        )
        assert actual == {NOW + n * HOUR: state for n, state in enumerate(series)}


def test_reprocessing_ticks_has_bounded_read_amplification(warehouse):
    schedule = Ticks(ago(hours=12), NOW, HOUR / 4)
    num_users = 50
    quotes = [price("BTC", 1, ago(days=3)), price("BTC", 2, ago(hours=12))]
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: [make_holding(f"u{n}", "BTC", n) for n in range(num_users)],
            TOKEN_PRICES: quotes[:1],
        },
    )
    refresh.run_due_ticks(warehouse, schedule, until=NOW)
    populate_warehouse(warehouse, {TOKEN_PRICES: quotes})

    rows_read = count_rows_read(
        lambda: refresh.run_due_ticks(
            warehouse, schedule, NOW, late=make_df(TOKEN_PRICES, quotes[1:])
        )
    )
    assert num_users * schedule.count < rows_read < 7 * num_users * schedule.count
    assert (
        collect_tuples(
            warehouse.read(VALUE_HISTORY).filter("user_id = 'u3'"), "total_value_usd"
        )
        == [(6,)] * 49
    )
    ranks_df = warehouse.read(LEADERBOARD_SNAPSHOTS).filter("user_id = 'u3'")
    assert (
        collect_tuples(ranks_df, "total_value_usd", "rank") == [(6, num_users - 3)] * 25
    )


def test_reranking_preserves_duplicate_and_null_user_latest_values(warehouse):
    schedule = Ticks(ago(minutes=90), NOW, HOUR / 4)
    quotes = [
        price("BTC", 1, ago(days=3)),
        price("ETH", 2, ago(days=3)),
        price("BTC", 9, ago(minutes=70)),
    ]
    latest_values = [
        value(None, 4, ago(days=2)),
        value("twice", 5, ago(days=2)),
        value("twice", 5, ago(days=2)),
    ]
    holdings = [
        make_holding("u1", "BTC", 1),
        make_holding("u2", "ETH", 1),
        make_holding("u2", None, 1),
    ]
    populate_warehouse(
        warehouse,
        {
            HOLDINGS: holdings,
            TOKEN_PRICES: quotes[:2],
            LATEST_VALUES: latest_values,
            OPENING_VALUES: [],
        },
    )
    refresh.run_due_ticks(warehouse, schedule, until=ago(minutes=60))
    populate_warehouse(warehouse, {TOKEN_PRICES: quotes})
    refresh.run_due_ticks(
        warehouse,
        schedule,
        until=ago(minutes=15),
        late=make_df(TOKEN_PRICES, quotes[2:]),
    )

    unchanged_rows = [("twice", 5), ("twice", 5), ("u2", 2), (None, 4)]
    expected = {
        90: [("u1", 1), *unchanged_rows],
        60: [("u1", 9), *unchanged_rows],
        30: [("u1", 9), *unchanged_rows],
    }
    actual = collect_tuples(
        warehouse.read(LEADERBOARD_SNAPSHOTS),
        "snapshot_at",
        "user_id",
        "total_value_usd",
    )
    assert Counter(actual) == Counter(
        (ago(minutes=minutes), *row)
        for minutes, snapshot in expected.items()
        for row in snapshot
    )
    assert Counter(
        collect_tuples(warehouse.read(LATEST_VALUES), "user_id", "total_value_usd")
    ) == Counter(expected[30])
