"""Test cost basis against a reference FIFO lot queue that processes transactions sequentially."""

from collections import defaultdict, deque
from datetime import date

import pytest

from ledgerloom.analytics.lots import fifo_realized_gains
from ledgerloom.analytics.tax import tax_year_reports, wash_sales
from ledgerloom.functions.times import to_utc
from ledgerloom.plans import accounting
from ledgerloom.session import TASK_ROWS_SETTING
from ledgerloom.tables import LEDGER, TOKEN_PRICES
from tests.builders import (
    ago,
    dollars,
    make_df,
    collect_mapping,
    price,
    price_at,
    signed_amount,
    collect_tuples,
    tx,
)
from tests.traffic import count_shuffled_rows, stored_frames


def test_fifo_matches_reference_implementation(spark, awkward, awkward_dir):
    lot_queues = defaultdict(deque)
    expected_realized = {}
    for row in sorted(
        awkward[LEDGER], key=lambda row: (row["occurred_at"], row["tx_id"])
    ):
        if row["user_id"] is None or row["token_symbol"] is None:
            continue
        lots = lot_queues[row["user_id"], row["token_symbol"]]
        price_usd = (
            price_at(awkward[TOKEN_PRICES], row["token_symbol"], row["occurred_at"])
            or 0
        )
        if signed_amount(row) > 0:
            lots.append(
                {"tx_id": row["tx_id"], "left": row["amount"], "usd": price_usd}
            )
            continue
        covered_amount = cost = 0
        while lots and covered_amount < row["amount"]:
            matched_amount = min(lots[0]["left"], row["amount"] - covered_amount)
            covered_amount = covered_amount + matched_amount
            cost = cost + matched_amount * lots[0]["usd"]
            lots[0]["left"] -= matched_amount
            if not lots[0]["left"]:
                lots.popleft()
        expected_realized[row["tx_id"]] = (
            covered_amount,
            dollars(covered_amount * price_usd),
            dollars(cost),
        )

    gains = accounting.fifo_realized_gains(spark, awkward_dir)
    assert (
        collect_mapping(gains, "tx_id", "covered_amount", "proceeds_usd", "cost_usd")
        == expected_realized
    )
    expected_open = {
        lot["tx_id"]: (lot["left"], dollars(lot["left"] * lot["usd"]))
        for q in lot_queues.values()
        for lot in q
    }
    assert (
        collect_mapping(
            accounting.open_lot_gains(spark, awkward_dir),
            "tx_id",
            "remaining_amount",
            "cost_usd",
        )
        == expected_open
    )


def test_tax_year_totals_and_loss_carryforward():
    events = [
        (date(2021, 1, 1), 100, "BUY", 10),
        (date(2021, 3, 1), 500, "STAKE", 10),
        (date(2021, 4, 1), 500, "UNSTAKE", 10),
        (date(2021, 6, 1), 40, "SELL", 5),
        (date(2022, 6, 1), 200, "SELL", 1),
        (date(2022, 7, 1), 200, "AIRDROP", 1),
        (date(2022, 8, 1), 900, "TRANSFER_OUT", 3),
        (date(2023, 6, 1), 300, "SELL", 3),
    ]
    ledger = [
        tx(str(day), tx_type, amount, occurred_at=to_utc(day))
        for day, _, tx_type, amount in events
    ]
    ledger.append(
        tx(
            "unpriced",
            "SELL",
            1,
            token_symbol="NEVER",
            occurred_at=to_utc(date(2023, 1, 1)),
        )
    )
    prices = [price("BTC", usd, to_utc(day)) for day, usd, _, _ in events]
    report = tax_year_reports(
        make_df(LEDGER, ledger), make_df(TOKEN_PRICES, prices)
    ).orderBy("tax_year")
    assert report.drop("user_id").toArrow().to_pydict() == {
        "tax_year": [2021, 2022, 2023],
        "disposal_count": [1, 1, 2],
        "proceeds_usd": [200, 200, 900],
        "cost_usd": [500, 100, 300],
        "uncovered_proceeds_usd": [0, 0, 300],
        "unknown_cost_proceeds_usd": [0, 0, 300],
        "short_term_gain_usd": [-300, 0, 400],
        "long_term_gain_usd": [0, 100, 200],
        "income_usd": [0, 200, 0],
        "unpriced_count": [0, 0, 1],
        "net_gain_usd": [-300, 100, 600],
        "loss_carried_in_usd": [0, 300, 200],
        "taxable_gain_usd": [0, 0, 400],
        "loss_carried_out_usd": [300, 200, 0],
    }


def test_wash_sale_losses_match_tax_report():
    events = [("BUY", 100), ("STAKE", 100), ("UNSTAKE", 50), ("SELL", 80), ("BUY", 80)]
    ledger = make_df(
        LEDGER,
        [
            tx(str(n), tx_type, occurred_at=ago(days=9 - n))
            for n, (tx_type, _) in enumerate(events)
        ],
    )
    prices = make_df(
        TOKEN_PRICES,
        [price("BTC", usd, ago(days=9 - n)) for n, (_, usd) in enumerate(events)],
    )
    assert collect_tuples(
        wash_sales(ledger, prices), "tx_id", "gain_usd", "purchase_tx_id"
    ) == [("3", -20, "4")]
    assert collect_tuples(tax_year_reports(ledger, prices), "net_gain_usd") == [(-20,)]


def test_lots_acquired_before_first_price_have_unknown_cost_basis():
    events = [("BUY", 1, 30), ("BUY", 2, 10), ("SELL", 2, 5)]
    ledger = make_df(
        LEDGER,
        [
            tx(str(days), tx_type, amount, occurred_at=ago(days=days))
            for tx_type, amount, days in events
        ],
    )
    prices = make_df(
        TOKEN_PRICES, [price("BTC", 70, ago(days=10)), price("BTC", 100, ago(days=5))]
    )
    report = tax_year_reports(ledger, prices)
    assert collect_tuples(
        report, "net_gain_usd", "uncovered_proceeds_usd", "unknown_cost_proceeds_usd"
    ) == [(130, 0, 100)]


@pytest.fixture
def one_hot_position(setting):
    """Return a skewed ledger and prices: 600 buys at $10, 600 sells at $7, 600 more buys. One user has 10% of each."""
    setting(TASK_ROWS_SETTING, "200")
    ledger = [
        tx(
            f"{days}-{n}",
            tx_type,
            user_id="hot" if n < 60 else f"u{n}",
            occurred_at=ago(days=days),
        )
        for tx_type, days in [("BUY", 9), ("SELL", 5), ("BUY", 1)]
        for n in range(600)
    ]
    return make_df(LEDGER, ledger), make_df(
        TOKEN_PRICES, [price("BTC", 10, ago(days=9)), price("BTC", 7, ago(days=5))]
    )


def test_skew_handling_does_not_materialize_unskewed_positions(one_hot_position):
    with stored_frames() as materialized:
        assert (
            collect_tuples(fifo_realized_gains(*one_hot_position), "gain_usd")
            == [(-3,)] * 600
        )
    assert 180 <= sum(df.count() for _, df in materialized) < 900


def test_tax_reports_shuffle_unskewed_positions_once(one_hot_position):
    report = tax_year_reports(*one_hot_position)
    tx_count, user_count = 1800, 541
    assert count_shuffled_rows(report) < 1.1 * (tx_count + 2 * user_count)
    assert sorted(row.net_gain_usd for row in report.collect()) == [-180] + [-3] * 540


@pytest.mark.usefixtures("no_broadcasts")
def test_wash_sales_match_losses_to_purchases_in_one_shuffle(one_hot_position):
    wash_sales_df = wash_sales(*one_hot_position)
    assert count_shuffled_rows(wash_sales_df) <= 1800
    assert [row.gain_usd for row in wash_sales_df.collect()] == [-3] * 600
