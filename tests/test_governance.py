from decimal import Decimal

import pytest

from ledgerloom import tables
from ledgerloom.jobs.purge import purge_deleted_users
from ledgerloom.jobs.reports import integrity_report
from ledgerloom.operators.access import authorize_changes, filter_visible_rows
from ledgerloom.operators.holdings import get_user_holdings, lookup_holdings
from tests.builders import (
    BASE_TABLES,
    CATALOGUE,
    NOW,
    Stop,
    ago,
    change,
    populate_warehouse,
    make_df,
    collect_mapping,
    get_physical_plan,
    price,
    collect_tuples,
    tx,
    value,
)


def test_viewers_see_their_own_rows_and_public_tables():
    ledger = make_df(
        tables.LEDGER,
        [tx("mine"), tx("theirs", user_id="u2"), tx("nobody's", user_id=None)],
    )
    assert collect_tuples(
        filter_visible_rows(ledger, tables.LEDGER, "u1"), "tx_id"
    ) == [("mine",)]
    assert filter_visible_rows(ledger, tables.LEDGER, None).isEmpty()
    assert (
        filter_visible_rows(
            make_df(tables.TOKENS, CATALOGUE), tables.TOKENS, None
        ).count()
        == 3
    )
    assert filter_visible_rows(
        make_df(tables.COUNTED_CHANGES, [(1,)]), tables.COUNTED_CHANGES, "u1"
    ).isEmpty()


@pytest.mark.parametrize(
    ("table", "allowed"),
    [
        (tables.LEDGER, [0, 1, 2]),
        (tables.UPLOADS, [0]),
        (tables.EXPORT_REQUESTS, [0]),
        (tables.HOLDINGS, []),
    ],
)
def test_owner_write_permissions(table, allowed):
    own_tx = tx("a")
    other_user_tx = tx("a", user_id="u2")
    null_user_tx = tx("a", user_id=None)
    pairs = [
        (None, own_tx),
        (own_tx, own_tx),
        (own_tx, None),
        (own_tx, other_user_tx),
        (other_user_tx, own_tx),
        (None, other_user_tx),
    ]
    changes = [change(seq, *pair) for seq, pair in enumerate(pairs)] + [
        change(9, None, null_user_tx, actor_id=None)
    ]
    allowed_by_seq = collect_mapping(
        authorize_changes(make_df(tables.LEDGER_CHANGES, changes), table),
        "seq",
        "allowed",
    )
    assert allowed_by_seq == {row["seq"]: row["seq"] in allowed for row in changes}


def test_integrity_report(warehouse):
    ledger = [
        tx("a", external_tx_id="e"),
        tx("b", "SWAP", external_tx_id="e"),
        tx("c", user_id="nobody"),
        tx("d"),
    ]
    populate_warehouse(
        warehouse,
        {
            **BASE_TABLES,
            tables.LEDGER: ledger,
            tables.TOKEN_PRICES: [price("NOPE", 1, NOW)] * 3,
        },
    )
    assert collect_tuples(integrity_report(warehouse)) == [
        ("ledger", "tx_type", "ENUM", 1),
        ("ledger", "user_id", "FOREIGN_KEY", 1),
        ("ledger", "user_id, external_tx_id", "UNIQUE", 2),
        ("token_prices", "token_symbol", "FOREIGN_KEY", 3),
        ("token_prices", "token_symbol, fetched_at", "UNIQUE", 3),
    ]


def test_purge_rewrites_only_affected_partitions_and_lists_unused_folders(warehouse):
    history = [value("u2", 1, ago(days=1)), value("u1", 2, NOW), value("u2", 3, NOW)]
    populate_warehouse(
        warehouse,
        {
            tables.APP_USERS: [("u1", NOW, NOW), ("u2", NOW, None)],
            tables.VALUE_HISTORY: history,
        },
    )
    yesterday_folder, today_folder = warehouse.version().folders(tables.VALUE_HISTORY)
    purge_deleted_users(warehouse)
    assert warehouse.version().stored_partitions(tables.VALUE_HISTORY) == {
        20250331: 1,
        20250401: 1,
    }
    assert yesterday_folder in warehouse.version().folders(tables.VALUE_HISTORY)
    assert warehouse.unused_folders(tables.VALUE_HISTORY) == [today_folder]


def test_holdings_lookup_and_predicate_pushdown(warehouse):
    holding_rows = [
        ("u1", "BTC", Decimal(0)),
        ("u1", "ETH", Decimal(-1)),
        ("u2", "BTC", Decimal(2)),
    ]
    populate_warehouse(warehouse, {tables.HOLDINGS: holding_rows})
    holdings = warehouse.read(tables.HOLDINGS)
    lookups = [(1, "u1", None), (2, "u2", "BTC"), (3, "u2", "ETH"), (4, None, None)]
    matched_df = lookup_holdings(
        holdings, make_df("no int, user_id string, token_symbol string", lookups)
    )
    assert collect_tuples(matched_df) == [
        (1, "u1", "BTC", 0),
        (1, "u1", "ETH", -1),
        (2, "u2", "BTC", 2),
    ]
    assert "EqualTo(user_id,u1)" in get_physical_plan(get_user_holdings(holdings, "u1"))


def test_interrupted_purge_completes_on_retry(warehouse, stop_at_commit):
    populate_warehouse(
        warehouse,
        {
            tables.APP_USERS: [("u1", NOW, NOW), ("u2", NOW, None)],
            tables.LEDGER: [tx("a"), tx("b", user_id="u2"), tx("c", user_id=None)],
            tables.LATEST_VALUES: [value("u1", 1, NOW)],
            tables.LEADERBOARD_SNAPSHOTS: [(NOW, "u1", 1), (NOW, "u2", 2)],
            tables.AUDIT_LOG: [{"audit_id": "x", "user_id": "u1"}],
        },
    )
    stop_at_commit(2)
    with pytest.raises(Stop):
        purge_deleted_users(warehouse)
    report = collect_mapping(
        purge_deleted_users(warehouse), "table_name", "rows_removed", "rows_kept"
    )
    assert report == {
        "ledger": (0, 2),
        "latest_values": (1, 0),
        "leaderboard_snapshots": (1, 1),
        "app_users": (1, 1),
    }
    assert collect_tuples(
        warehouse.read(tables.LEADERBOARD_SNAPSHOTS), "user_id", "rank"
    ) == [("u2", 2)]
    assert warehouse.read(tables.AUDIT_LOG).count() == 1
