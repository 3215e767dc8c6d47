"""Test reports on small datasets against hand-calculated results."""

import math
from fractions import Fraction

from pytest import approx

from ledgerloom.analytics import balances, market, ownership, performance, risk
from ledgerloom.operators.changes import ledger_versions
from ledgerloom.tables import (
    HOLDINGS,
    LEDGER,
    LEDGER_CHANGES,
    TOKEN_PRICES,
    TOKENS,
    VALUE_HISTORY,
)
from tests.builders import (
    CATALOGUE,
    NOW,
    ago,
    change,
    make_df,
    collect_mapping,
    price,
    collect_tuples,
    tx,
    value,
)
from tests.test_refresh import make_holding


def make_daily_prices(token_symbol, closes):
    """Build one price row per day, ending yesterday at noon."""
    return [
        price(token_symbol, usd, ago(days=len(closes) - day, hours=-12))
        for day, usd in enumerate(closes)
    ]


def test_overdraft_episodes():
    trades = [("SELL", 2), ("SELL", 3), ("BUY", 5), ("SELL", 1)]
    ledger = make_df(
        LEDGER,
        [
            tx(str(i), *trade, occurred_at=ago(days=9 - i))
            for i, trade in enumerate(trades)
        ],
    )
    episodes = collect_mapping(
        balances.overdraft_episodes(ledger),
        "started_at",
        "ended_at",
        "tx_count",
        "lowest_balance",
    )
    assert episodes == {ago(days=9): (ago(days=7), 2, -5), ago(days=6): (None, 1, -1)}


def test_ledger_versions():
    original, updated = tx("a"), tx("a", amount=2)
    changes = [
        change(1, original, updated, changed_at=ago(days=2)),
        change(2, updated, None, changed_at=ago(days=1)),
    ]
    versions = ledger_versions(
        make_df(LEDGER, [original]),
        make_df(LEDGER_CHANGES, [*changes, change(3, None, original)]),
    )
    assert collect_tuples(
        versions, "version", "amount", "valid_from", "valid_to", "ended_by"
    ) == [
        (1, 1, ago(days=10), ago(days=2), "UPDATE"),
        (2, 2, ago(days=2), ago(days=1), "DELETE"),
        (3, 1, NOW, None, None),
    ]


def test_deposit_does_not_change_time_weighted_return():
    ledger = make_df(LEDGER, [tx("a"), tx("b", amount=99, occurred_at=ago(days=1))])
    prices = make_df(
        TOKEN_PRICES,
        [
            price("BTC", usd, ago(days=days))
            for usd, days in [(10, 2), (20, 1), (15, 0)]
        ],
    )
    assert collect_tuples(
        performance.time_weighted_returns(ledger, prices, ago(days=2), NOW)
    ) == [("u1", 2, approx(1.5))]


def test_max_drawdown_uses_relative_not_absolute_loss():
    history = make_df(
        VALUE_HISTORY,
        [value("u1", usd, ago(days=9 - i)) for i, usd in enumerate([10, 4, 1000, 500])],
    )
    assert collect_tuples(performance.max_drawdowns(history)) == [
        ("u1", approx(0.6), ago(days=9), 10, ago(days=8), 4)
    ]


def test_daily_candles_hourly_grid_and_feed_gaps():
    quotes = [(5, 230), (9, 220), (0, 210), (3, 200), (4, 30)]
    prices = make_df(
        TOKEN_PRICES,
        [price("BTC", usd, ago(minutes=minutes)) for usd, minutes in quotes],
    )
    assert collect_tuples(
        market.daily_price_candles(prices),
        "open_usd",
        "high_usd",
        "low_usd",
        "close_usd",
    ) == [(5, 9, 3, 4)]
    grid = market.hourly_price_grid(prices, ago(hours=3), NOW)
    assert collect_tuples(grid, "price_usd", "is_carried") == [
        (3, False),
        (3, True),
        (3, True),
        (4, False),
    ]
    gaps = market.price_feed_gaps(
        make_df(TOKENS, CATALOGUE[:1]), prices, ago(hours=4), NOW
    )
    assert [gap[:3] for gap in collect_tuples(gaps)] == [
        ("BTC", ago(hours=3), ago(hours=1))
    ]


def test_price_spikes():
    spikes = market.price_spikes(
        make_df(
            TOKEN_PRICES, make_daily_prices("BTC", [10, 11, 9, 10, 12, 20, 23, -1, 5])
        )
    )
    assert sorted(collect_tuples(spikes, "price_usd")) == [(-1,), (5,), (23,)]


def test_volatility_and_correlations():
    closes_by_token = {
        "A": [1, 2, 1],
        "B": [3, 12, 3],
        "C": [4, 2, 4],
        "FLAT": [7, 7, 7],
    }
    prices = make_df(
        TOKEN_PRICES,
        [
            row
            for token, closes in closes_by_token.items()
            for row in make_daily_prices(token, closes)
        ],
    )
    date_range = ago(days=3).date(), ago(days=1).date()
    last_day_df = market.rolling_volatility(prices, *date_range).filter(
        "token_symbol = 'A' and return_count = 2"
    )
    assert collect_tuples(last_day_df, "average_usd", "volatility") == [
        approx((4 / 3, math.log(2) * math.sqrt(2 * 365)))
    ]
    assert collect_tuples(
        market.token_correlations(prices, *date_range, min_days=2)
    ) == [
        ("A", "B", 2, approx(1)),
        ("A", "C", 2, approx(-1)),
        ("A", "FLAT", 2, None),
        ("B", "C", 2, approx(-1)),
        ("B", "FLAT", 2, None),
        ("C", "FLAT", 2, None),
    ]


def test_token_baskets():
    tokens_by_user = {"u1": "AB", "u2": "AB", "u3": "A", "u4": "C"}
    holdings = make_df(
        HOLDINGS,
        [
            make_holding(user, token, 1)
            for user in tokens_by_user
            for token in tokens_by_user[user]
        ],
    )
    assert collect_tuples(ownership.token_baskets(holdings, Fraction(1, 2), 1)) == [
        (["A", "B"], 2, approx(4 / 3))
    ]


def test_concentration_stale_prices_and_value_at_risk():
    holdings = make_df(
        HOLDINGS,
        [
            make_holding("u1", "BTC", 2),
            make_holding("u1", "OLD", 1),
            make_holding("u1", "NEVER", 5),
        ],
    )
    prices = make_df(
        TOKEN_PRICES,
        [*make_daily_prices("BTC", [100, 50, 40, 45]), price("OLD", 10, ago(days=30))],
    )
    assert collect_tuples(risk.portfolio_concentration(holdings, prices)) == [
        ("u1", 2, "BTC", approx(0.9), approx(0.82))
    ]
    assert collect_tuples(risk.stale_price_exposure(holdings, prices, ago(days=1))) == [
        ("u1", 1, 1, 1, 90, 10, ago(days=30))
    ]
    value_at_risk = risk.portfolio_value_at_risk(
        holdings, prices, ago(days=1).date(), days=3, tail_days=2
    )
    assert collect_tuples(value_at_risk) == [
        ("u1", approx(90 * 0.2), approx(90 * 0.35))
    ]
