"""Tests for streaming recovery from mid-batch failures and for handling of out-of-order input."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import tables
from ledgerloom.functions.times import HOUR, Ticks
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.plans import change_feed_sql, replays, replays_sql
from ledgerloom.sources.files import FileSystem
from ledgerloom.streaming import activity, ledger, prices, sink, values
from tests.builders import (
    BASE_TABLES,
    NOW,
    Stop,
    ago,
    change,
    populate_warehouse,
    collect_mapping,
    payload,
    collect_tuples,
    tx,
)
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def two_stops(monkeypatch):
    """Fail each stream just before and just after its second batch commits, restarting it both times.

    Return the list of warehouses that the streams wrote to.
    """
    original_publish = FileSystem.publish_text
    warehouses = []

    def start_with_restarts(stream_df, warehouse, name, *args):
        warehouses.append(warehouse)
        for fail_after_commit in (False, True):

            def publish_with_failure(
                fs, path, text, fail_after_commit=fail_after_commit
            ):
                is_second_batch = f'"stream.{name}": 1' in text
                if fail_after_commit or not is_second_batch:
                    original_publish(fs, path, text)
                if is_second_batch:
                    raise Stop

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                patch.setattr(FileSystem, "publish_text", publish_with_failure)
                sink.start_stream(stream_df, warehouse, name, *args).awaitTermination()
        return sink.start_stream(stream_df, warehouse, name, *args)

    for module in (activity, ledger, prices, values):
        monkeypatch.setattr(module, "start_stream", start_with_restarts)
    return warehouses


@pytest.mark.parametrize(
    "name", [name for name in vars(replays) if name.startswith("stream_")]
)
def test_restarted_stream_matches_reference_results(
    spark, awkward, awkward_dir, two_stops, name
):
    result_df = getattr(replays, name)(spark, awkward_dir)
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_dir, getattr(replays_sql, name.upper()))
    )

    read_table = two_stops[0].read
    if name == "stream_holdings":
        audit_entries = collect_mapping(
            read_table(tables.AUDIT_LOG), "seq", "entity_id"
        )
        assert audit_entries == {
            row["seq"]: row["tx_id"] for row in awkward[tables.LEDGER_CHANGES]
        }
        assert_same_table(
            read_table(tables.HOLDINGS).toArrow(),
            run_sql(awkward_dir, change_feed_sql.MAINTAIN_HOLDINGS),
        )
    if name == "stream_csv_imports":
        imported_ids = set(collect_mapping(read_table(tables.LEDGER), "tx_id")) - {
            row["tx_id"] for row in awkward[tables.LEDGER]
        }
        assert imported_ids
        assert collect_mapping(
            read_table(tables.AUDIT_LOG), "entity_id", "action"
        ) == dict.fromkeys(imported_ids, "CREATE")
        assert collect_tuples(read_table(tables.HOLDINGS)) == collect_tuples(
            compute_holdings(read_table(tables.LEDGER))
        )
    if name == "stream_scheduled_refresh":
        holders = {
            user for (user,) in collect_tuples(read_table(tables.HOLDINGS), "user_id")
        }
        refreshed_keys = [
            (user, ago(minutes=15 * ticks_ago))
            for user in holders
            for ticks_ago in range(48)
        ]
        existing_keys = [
            (row["user_id"], row["calculated_at"])
            for row in awkward[tables.VALUE_HISTORY]
        ]
        assert collect_tuples(
            read_table(tables.VALUE_HISTORY), *tables.VALUE_HISTORY.key
        ) == sorted({*existing_keys, *refreshed_keys}, key=str)


def make_quote_payload(payload_id, usd, hours_ago):
    return payload(payload_id, f'{{"bitcoin":{{"usd":{usd}}}}}', ago(hours=hours_ago))


def test_late_quote_retracts_alert(warehouse, deliver):
    populate_warehouse(warehouse, BASE_TABLES)
    for quote, expected_alerts in [
        (make_quote_payload(1, 100, 3), []),
        (make_quote_payload(3, 121, 1), [(121, 100, "UP")]),
        (make_quote_payload(2, 110, 2), []),
    ]:
        prices.stream_price_alerts(
            warehouse, deliver(tables.PRICE_PAYLOADS, [quote])
        ).awaitTermination()
        assert (
            collect_tuples(
                warehouse.read(tables.PRICE_ALERTS),
                "price_usd",
                "previous_usd",
                "direction",
            )
            == expected_alerts
        )


def test_late_change_merges_two_sessions(warehouse, deliver):
    def make_edit(minutes_ago):
        return change(minutes_ago, None, tx("a"), changed_at=ago(minutes=minutes_ago))

    separate_sessions = [(ago(hours=1), ago(hours=1), 1), (NOW, NOW, 1)]
    for batch, expected in [
        ([make_edit(60), make_edit(0)], separate_sessions),
        ([make_edit(30), make_edit(0)], [(ago(hours=1), NOW, 3)]),
    ]:
        activity.stream_edit_sessions(
            warehouse, deliver(tables.LEDGER_CHANGES, batch)
        ).awaitTermination()
        assert (
            collect_tuples(
                warehouse.read(tables.EDIT_SESSIONS),
                "started_at",
                "ended_at",
                "inserts",
            )
            == expected
        )


def test_late_insert_does_not_restore_deleted_transaction(warehouse, deliver):
    for change_event in (change(2, tx("a"), None), change(1, None, tx("a"))):
        ledger.stream_ledger_mirror(
            warehouse, deliver(tables.LEDGER_CHANGES, [change_event])
        ).awaitTermination()
    assert warehouse.read(tables.LEDGER).isEmpty()


def test_imports_files_from_manifest_paths(warehouse, deliver, tmp_path):
    path = tmp_path / "trades.csv"
    path.write_text("token_symbol,tx_type,amount,occurred_at\nBTC,BUY,2,2025-03-01")
    populate_warehouse(warehouse, BASE_TABLES)
    manifest_entry = {"user_id": "u1", "file_path": str(path), "uploaded_at": NOW}
    for _ in range(2):
        ledger.stream_csv_imports(
            warehouse, deliver(tables.UPLOAD_MANIFEST, [manifest_entry])
        ).awaitTermination()
    assert collect_tuples(warehouse.read(tables.HOLDINGS), "total_amount") == [(2,)]


def test_past_ticks_are_reprocessed_only_when_affected_by_late_price(
    warehouse, deliver
):
    def run_refresh(*payloads):
        feed = deliver(tables.PRICE_PAYLOADS, payloads)
        schedule = Ticks.endless(ago(hours=2), HOUR)
        values.stream_scheduled_refresh(
            warehouse, feed, schedule, clock=lambda: NOW
        ).awaitTermination()
        return warehouse.version().folders(tables.VALUE_HISTORY)

    populate_warehouse(
        warehouse, {**BASE_TABLES, tables.HOLDINGS: [("u1", "BTC", Decimal(1))]}
    )
    initial_partitions = run_refresh(
        make_quote_payload(1, 10, 2),
        make_quote_payload(4, 40, 0),
        make_quote_payload(5, 50, -9000),
    )
    assert run_refresh(make_quote_payload(3, 30, 0.5)) == initial_partitions
    run_refresh(make_quote_payload(2, 20, 1.5))
    history = collect_mapping(
        warehouse.read(tables.VALUE_HISTORY), "calculated_at", "total_value_usd"
    )
    assert history == {ago(hours=2): 10, ago(hours=1): 20, NOW: 40}


def test_scheduled_ticks_run_without_new_payloads(warehouse, deliver):
    populate_warehouse(
        warehouse, {**BASE_TABLES, tables.HOLDINGS: [("u1", "BTC", Decimal(1))]}
    )
    feed = deliver(tables.PRICE_PAYLOADS, [make_quote_payload(1, 10, 2)])
    schedule = Ticks.endless(ago(hours=2), HOUR / 4)
    for now in (ago(hours=1), NOW):
        values.stream_scheduled_refresh(
            warehouse, feed, schedule, clock=lambda now=now: now
        ).awaitTermination()
    assert warehouse.read(tables.VALUE_HISTORY).count() == 9
    assert warehouse.read(tables.LEADERBOARD_SNAPSHOTS).count() == 5


def test_token_flows_count_very_late_changes_once_without_streaming_state(
    warehouse, deliver
):
    def make_insert(seq, days_ago):
        return change(seq, None, tx(str(seq)), changed_at=ago(days=days_ago))

    for batch in (
        [make_insert(seq, 90) for seq in range(50)],
        [make_insert(50, 0)],
        [make_insert(0, 90), make_insert(51, 90)],
    ):
        query = activity.stream_token_flows(
            warehouse, deliver(tables.LEDGER_CHANGES, batch)
        )
        query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert (
        collect_tuples(warehouse.read(tables.TOKEN_FLOWS), "tx_count")
        == [(1,)] * 4 + [(51,)] * 4
    )
