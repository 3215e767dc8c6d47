"""Test CSV imports. The invalid and malformed records are synthetic test data."""

from decimal import Decimal

import pytest

from ledgerloom import tables as stored
from ledgerloom.jobs.refresh import import_and_rerank
from ledgerloom.tables import (
    APP_USERS,
    AUDIT_LOG,
    HOLDINGS,
    LEDGER,
    TOKENS,
    UPLOAD_ERRORS,
    UPLOAD_FILES,
    UPLOADS,
)
from tests.builders import (
    BASE_TABLES,
    NOW,
    Stop,
    populate_warehouse,
    make_df,
    price,
    collect_tuples,
    upload,
)

HEADER = "external_tx_id,token_symbol,tx_type,amount,occurred_at"


def make_csv_line(external_id="", token="BTC", tx_type="BUY", amount="1"):
    return f"{external_id},{token},{tx_type},{amount},2025-03-05T08:30:00Z"


def csv(*lines):
    return "\n".join([HEADER, *lines])


def test_retrying_interrupted_rerank_writes_one_post_import_snapshot(
    warehouse, stop_at_commit
):
    populate_warehouse(
        warehouse,
        {
            **BASE_TABLES,
            HOLDINGS: [("u2", "BTC", Decimal(2))],
            stored.TOKEN_PRICES: [price("BTC", 10, NOW)],
        },
    )
    uploads = make_df(UPLOAD_FILES, [upload("up", csv(make_csv_line(amount="3")))])
    stop_at_commit(1)
    with pytest.raises(Stop):
        import_and_rerank(warehouse, uploads, NOW)
    assert warehouse.read(stored.LEADERBOARD_SNAPSHOTS).isEmpty()
    assert collect_tuples(import_and_rerank(warehouse, uploads, NOW)) == [
        ("u1", 1, None, 30, None, 1),
        ("u2", 0, 20, 20, 1, 2),
    ]
    import_and_rerank(warehouse, uploads, NOW)
    assert collect_tuples(warehouse.read(stored.LEADERBOARD_SNAPSHOTS)) == [
        (NOW, "u1", 1, 30, None),
        (NOW, "u2", 2, 20, None),
    ]
