import json
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.jobs.changes import apply_changes
from ledgerloom.jobs.setup import initialise
from ledgerloom.operators.changes import (
    apply_ledger_changes,
    find_change_feed_gaps,
    reconcile_holdings,
)
from ledgerloom.operators.holdings import (
    apply_holding_changes,
    compute_holdings,
    with_signed_amount,
)
from ledgerloom.plans import change_feed, change_feed_sql
from ledgerloom.tables import AUDIT_LOG, HOLDINGS, LEDGER, LEDGER_CHANGES, TX_TYPES
from tests.builders import (
    Stop,
    change,
    make_df,
    collect_mapping,
    collect_records,
    signed_amount,
    collect_tuples,
    tx,
)
from tests.comparison import assert_same_table, run_sql

BUY_5 = tx("a", "BUY", 5)
SELL_5 = tx("b", "SELL", 5)
SELL_3 = tx("b", "SELL", 3)
BUY_3 = tx("c", "BUY", 3)

# Each scenario lists one user's changes as (old row, new row) pairs, followed by the expected holdings.
SCENARIOS = {
    "each type once": ([(None, tx(name, name)) for name in TX_TYPES], {"BTC": 1}),
    "sold out": ([(None, BUY_5), (None, SELL_5)], {"BTC": 0}),
    "oversold": ([(None, SELL_3)], {"BTC": -3}),
    "deleted": ([(None, BUY_5), (BUY_5, None)], {}),
    "reversed": ([(None, BUY_5), (BUY_5, tx("a", "SELL", 5))], {"BTC": -5}),
    "updated to zero": ([(None, BUY_5), (None, SELL_3), (SELL_3, SELL_5)], {"BTC": 0}),
    "moved": ([(None, BUY_5), (BUY_5, {**BUY_5, "token_symbol": "ETH"})], {"ETH": 5}),
    "removed and back": (
        [(None, BUY_5), (None, SELL_5), (None, BUY_3), (BUY_3, None), (SELL_5, None)],
        {"BTC": 5},
    ),
    "dust": (
        [(None, tx(name, amount="1e-18")) for name in "ab"],
        {"BTC": Decimal("2e-18")},
    ),
}


def make_scenario_change_feed():
    row_pairs = [
        [row and {**row, "user_id": user, "tx_id": user + row["tx_id"]} for row in pair]
        for user, (pairs, _) in SCENARIOS.items()
        for pair in pairs
    ]
    return make_df(
        LEDGER_CHANGES,
        [change(seq, old, new) for seq, (old, new) in enumerate(row_pairs)],
    )


def test_holdings_reflect_inserts_updates_and_deletes():
    holdings_df = apply_holding_changes(
        make_df(HOLDINGS, []), make_scenario_change_feed()
    )
    expected = {
        (user, *holding)
        for user, (_, balances) in SCENARIOS.items()
        for holding in balances.items()
    }
    assert set(collect_tuples(holdings_df.drop("updated_at"))) == expected


def test_complete_change_feed_matches_full_recompute():
    ledger_df = make_df(LEDGER, [])
    feed_df = make_scenario_change_feed()
    recomputed_df = compute_holdings(apply_ledger_changes(ledger_df, feed_df)).drop(
        "updated_at"
    )
    assert collect_tuples(
        apply_holding_changes(make_df(HOLDINGS, []), feed_df).drop("updated_at")
    ) == collect_tuples(recomputed_df)
    assert reconcile_holdings(ledger_df, feed_df).isEmpty()
    assert find_change_feed_gaps(ledger_df, feed_df).isEmpty()


def test_unordered_overlapping_batches_match_full_feed(
    warehouse, awkward, awkward_dir, stop_at_commit
):
    feed = awkward[LEDGER_CHANGES]
    initialise(warehouse, awkward_dir)
    stop_at_commit(2)
    apply_changes(warehouse, make_df(LEDGER_CHANGES, feed[:120]))
    with pytest.raises(Stop):
        apply_changes(warehouse, make_df(LEDGER_CHANGES, feed[100:]))
    apply_changes(warehouse, make_df(LEDGER_CHANGES, feed[100:]))

    ledger_df = with_signed_amount(warehouse.read(LEDGER))
    assert_same_table(
        ledger_df.toArrow(), run_sql(awkward_dir, change_feed_sql.APPLY_LEDGER_CHANGES)
    )
    assert_same_table(
        warehouse.read(HOLDINGS).toArrow(),
        run_sql(awkward_dir, change_feed_sql.MAINTAIN_HOLDINGS),
    )
    assert set(collect_mapping(warehouse.read(AUDIT_LOG), "seq", "action")) == {
        row["seq"] for row in feed
    }

    version = warehouse.version().number
    apply_changes(warehouse, make_df(LEDGER_CHANGES, feed))
    assert warehouse.version().number == version


def test_changes_round_trip_through_audit_log(spark, awkward, awkward_dir):
    def decode(name, text):
        if (
            text is None
            or name not in ("amount", "fee", "signed_amount")
            and not name.endswith("_at")
        ):
            return text
        return datetime.fromisoformat(text) if name.endswith("_at") else Decimal(text)

    changes_by_seq = {row["seq"]: row for row in awkward[LEDGER_CHANGES]}
    audit_log = collect_records(change_feed.write_audit_log(spark, awkward_dir))
    assert (
        len({entry["audit_id"] for entry in audit_log})
        == len(audit_log)
        == len(changes_by_seq)
    )
    for entry in audit_log:
        source = changes_by_seq[entry["seq"]]
        row_images = {
            side: source[f"{side}_row"]
            for side in ("new", "old")
            if source[f"{side}_row"]
        }
        metadata = json.loads(entry["metadata"])
        decoded = {
            side: {name: decode(name, text) for name, text in row.items()}
            for side, row in metadata.items()
        }
        assert decoded == {
            side: {**row, "signed_amount": signed_amount(row)}
            for side, row in row_images.items()
        }
        assert entry["user_id"] == next(
            (row["user_id"] for row in row_images.values() if row["user_id"]), None
        )
        assert entry["action"] == source["op"].replace("INSERT", "CREATE")
        assert (entry["entity_id"], entry["created_at"]) == (
            source["tx_id"],
            source["changed_at"],
        )
