"""Test that approximate results are within tolerance of the exact values."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from ledgerloom.analytics.activity import approx_active_users
from ledgerloom.analytics.performance import money_weighted_returns
from ledgerloom.analytics.rankings import approx_value_percentiles
from ledgerloom.tables import LEDGER, TOKEN_PRICES, VALUE_HISTORY
from tests.builders import (
    NOW,
    ago,
    dollars,
    make_df,
    collect_mapping,
    price,
    price_at,
    signed_amount,
    collect_tuples,
    tx,
    value,
)


def test_active_users_are_within_five_percent():
    rng = random.Random(3)
    events = [
        ("BTC", f"u{rng.randrange(20_000)}", ago(days=rng.randrange(1, 40)))
        for _ in range(30_000)
    ]
    events += [
        ("ETH", "u1", ago(days=33)),
        ("ETH", None, ago(days=2)),
        (None, "u1", ago(days=2)),
    ]
    ledger = make_df(
        "token_symbol string, user_id string, occurred_at timestamp", events
    )
    days = [ago(days=days_ago).date() for days_ago in range(5, 0, -1)]

    def count_active_users(token, day, window_days):
        return len(
            {
                user
                for t, user, ts in events
                if t == token and user and 0 <= (day - ts.date()).days < window_days
            }
        )

    estimates = collect_tuples(approx_active_users(ledger, days[0], days[-1]))
    assert {row[:2] for row in estimates} == {
        (t, day)
        for t in ("BTC", "ETH")
        for day in days
        if count_active_users(t, day, 30)
    }
    for token, day, *counts in estimates:
        for window_days, count in zip((1, 7, 30), counts):
            assert abs(
                count - count_active_users(token, day, window_days)
            ) <= 0.05 * count_active_users(token, day, window_days)


def test_percentiles_are_input_values_within_rank_tolerance():
    rng = random.Random(4)
    large_run = [
        Decimal(rng.randrange(-(10**22), 10**24)).scaleb(-10) for _ in range(30_000)
    ]
    runs = {NOW: large_run, ago(days=1): [Decimal(7)]}
    history = make_df(
        VALUE_HISTORY,
        [
            value(str(n), usd, ts)
            for ts, run in runs.items()
            for n, usd in enumerate(run)
        ],
    )
    result = collect_tuples(approx_value_percentiles(history))
    assert {row[:2] for row in result} == {(ts, len(run)) for ts, run in runs.items()}
    for ts, count, *estimates in result:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert (
                abs(sorted(runs[ts]).index(estimate) + 1 - quantile * count)
                <= 0.001 * count + 1
            )


def test_money_weighted_growth_solves_cash_flow_equation(awkward):
    start = ago(days=90)
    prices = [row for row in awkward[TOKEN_PRICES] if 0.1 < row["price_usd"] < 10] + [
        price("FLAT", 3, ago(days=900))
    ]
    ledger = awkward[LEDGER] + [
        tx(
            f"x{n}",
            tx_type,
            amount,
            "left early",
            "FLAT",
            occurred_at=ago(days=100 + n),
        )
        for n, (tx_type, amount) in enumerate(
            [("SELL", "0.3"), ("BUY", "0.1"), ("BUY", "0.2")]
        )
    ]
    cash_flows = defaultdict(list)
    end_values = defaultdict(Decimal)
    for row in ledger:
        flow_ts = max(row["occurred_at"], start)
        price_usd = price_at(prices, row["token_symbol"], flow_ts)
        if row["user_id"] and flow_ts < NOW and price_usd:
            cash_flows[row["user_id"]].append(
                (
                    signed_amount(row) * price_usd,
                    Decimal((NOW - flow_ts) / timedelta(days=90)),
                )
            )
            end_values[row["user_id"]] += signed_amount(row) * price_at(
                prices, row["token_symbol"], NOW
            )

    def compute_residual(user, growth):
        return sum(
            flow * Decimal(growth ** float(time_weight))
            for flow, time_weight in cash_flows[user]
        ) - dollars(end_values[user])

    returns = money_weighted_returns(
        make_df(LEDGER, ledger), make_df(TOKEN_PRICES, prices), start, NOW
    )
    actual = collect_mapping(
        returns, "user_id", "flow_count", "end_value_usd", "growth"
    )
    assert {user: row[:2] for user, row in actual.items()} == {
        u: (len(cash_flows[u]), dollars(end_values[u])) for u in cash_flows
    }
    assert (
        actual["left early"][2] is None
        and sum(row[2] is not None for row in actual.values()) > 5
    )
    for user, (_, _, growth) in actual.items():
        assert (growth is not None) == (
            compute_residual(user, 0.01) * compute_residual(user, 100) < 0
        )
        assert (
            growth is None
            or compute_residual(user, growth - 1e-7)
            * compute_residual(user, growth + 1e-7)
            <= 0
        )
