"""Tests for service scheduling and for enforcing ledger constraints on the change feed."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import tables
from ledgerloom.functions.times import HOUR, Ticks
from ledgerloom.jobs.changes import apply_changes
from ledgerloom.jobs.setup import register_external_tables, rebuild_holdings
from ledgerloom.operators import valuation
from ledgerloom.operators.frames import materialize, filter_new_rows
from ledgerloom.operators.holdings import compute_holdings
from ledgerloom.streaming.service import stream_service
from tests.builders import (
    BASE_TABLES,
    NOW,
    Stop,
    ago,
    change,
    populate_warehouse,
    make_df,
    collect_mapping,
    payload,
    price,
    collect_tuples,
    tx,
    upload,
    write_tables,
)
from tests.test_imports import csv, make_csv_line
from tests.traffic import count_rows_read, count_shuffled_rows, stored_frames


def test_service_stays_on_schedule_across_restarts_and_idle_periods(
    warehouse, deliver, stop_at_commit
):
    populate_warehouse(
        warehouse, {**BASE_TABLES, tables.TOKEN_PRICES: [price("BTC", 10, ago(days=1))]}
    )
    files = [
        upload("early", csv(make_csv_line()), uploaded_at=ago(minutes=88)),
        upload(
            "huge",
            csv(make_csv_line(amount="9e19"), make_csv_line(amount="9e19")),
            "u2",
            ago(minutes=88),
        ),
        upload("late", csv(make_csv_line(amount="2")), uploaded_at=ago(minutes=44)),
    ]
    quotes = [payload(1, '{"bitcoin":{"usd":20}}', ago(minutes=80))]
    inputs = deliver(tables.UPLOAD_FILES, files), deliver(tables.PRICE_PAYLOADS, quotes)

    def run_until(now):
        stream_service(
            warehouse, *inputs, ago(minutes=90), clock=lambda: now
        ).awaitTermination()

    stop_at_commit(1)
    with pytest.raises(StreamingQueryException):
        run_until(ago(minutes=60))
    run_until(ago(minutes=60))
    run_until(ago(minutes=30))

    expected_values = {
        ago(minutes=minutes): usd
        for minutes, usd in [(75, 10), (60, 20), (45, 20), (30, 60)]
    }
    assert (
        collect_mapping(
            warehouse.read(tables.VALUE_HISTORY), "calculated_at", "total_value_usd"
        )
        == expected_values
    )
    assert collect_tuples(
        warehouse.read(tables.LEADERBOARD_SNAPSHOTS), "snapshot_at"
    ) == [(ago(hours=1),), (ago(minutes=30),)]
    assert collect_mapping(
        warehouse.read(tables.UPLOADS), "upload_id", "status", "completed_at"
    ) == {
        "early": ("COMPLETED", ago(minutes=85)),
        "huge": ("FAILED", ago(minutes=85)),
        "late": ("COMPLETED", ago(minutes=40)),
    }
    assert (
        warehouse.read(tables.LEDGER).count()
        == warehouse.read(tables.AUDIT_LOG).count()
        == 2
    )


def reference_request_outcome(rows_by_id, request):
    current_row = rows_by_id.get(request["tx_id"])
    new_row = request["new_row"]
    actor_id = request["actor_id"]
    op = request["op"]
    if op != "INSERT" and not current_row:
        return "MISSING_ROW"
    if actor_id and any(
        row["user_id"] != actor_id
        for row in (op != "INSERT" and current_row, new_row)
        if row
    ):
        return "NOT_OWNER"
    if op == "DELETE":
        return "APPLIED"
    if new_row["tx_type"] not in tables.TX_TYPES or new_row["amount"] <= 0:
        return "INVALID"
    unique_key = new_row["user_id"], new_row["external_tx_id"]
    existing_keys = {
        (row["user_id"], row["external_tx_id"])
        for row in rows_by_id.values()
        if row is not current_row
    }
    if (op == "INSERT" and current_row) or (
        None not in unique_key and unique_key in existing_keys
    ):
        return "DUPLICATE"
    allowed_nulls = [None] if op == "UPDATE" else []
    if new_row["user_id"] not in ["u1", "u2", *allowed_nulls]:
        return "UNKNOWN_USER"
    return (
        "APPLIED"
        if new_row["token_symbol"] in ["BTC", "ETH", *allowed_nulls]
        else "UNKNOWN_TOKEN"
    )


def test_enforced_changes_match_sequential_reference(warehouse, stop_at_commit):
    rng = random.Random(5)

    def make_random_row():
        return tx(
            f"t{rng.randrange(50)}",
            rng.choice(["BUY"] * 8 + ["SELL", "SWAP"]),
            rng.randrange(12),
            rng.choice(["u1"] * 6 + ["u2", "u2", "nobody", None]),
            rng.choice(["BTC"] * 6 + ["ETH", "NOPE", None]),
            external_tx_id=rng.choice([None, f"e{rng.randrange(40)}"]),
        )

    rows_by_id = {
        f"t{n}": tx(f"t{n}", external_tx_id=f"e{n - 30}") for n in range(40, 60)
    }
    populate_warehouse(
        warehouse, {**BASE_TABLES, tables.LEDGER: list(rows_by_id.values())}
    )
    rebuild_holdings(warehouse)
    changes, expected = [], {}
    for seq in range(500):
        row = make_random_row()
        changes.append(
            change(
                seq,
                *rng.choice([(None, row), (row, row), (row, None)]),
                rng.choice([None, "u1"]),
                NOW,
            )
        )
        if (outcome := reference_request_outcome(rows_by_id, changes[-1])) == "APPLIED":
            rows_by_id = {
                tx_id: record
                for tx_id, record in (
                    rows_by_id | {row["tx_id"]: changes[-1]["new_row"]}
                ).items()
                if record
            }
        expected[seq] = outcome, rows_by_id.get(row["tx_id"], {}).get("amount")

    stop_at_commit(2)
    apply_changes(
        warehouse, make_df(tables.LEDGER_CHANGES, changes[:200]), enforce=True
    )
    with pytest.raises(Stop):
        apply_changes(warehouse, make_df(tables.LEDGER_CHANGES, changes), enforce=True)
    apply_changes(
        warehouse,
        make_df(tables.LEDGER_CHANGES, rng.sample(changes * 2, 1000)),
        enforce=True,
    )

    assert (
        collect_mapping(
            warehouse.read(tables.CHANGE_OUTCOMES), "seq", "outcome", "amount"
        )
        == expected
    )
    outcome_counts = Counter(outcome for outcome, _ in expected.values())
    ledger_df = warehouse.read(tables.LEDGER)
    assert (
        len(outcome_counts) == 7
        and warehouse.read(tables.AUDIT_LOG).count() == outcome_counts["APPLIED"]
    )
    assert collect_tuples(ledger_df) == collect_tuples(
        make_df(tables.LEDGER, list(rows_by_id.values()))
    )
    incremental_df = warehouse.read(tables.HOLDINGS)
    recomputed_df = compute_holdings(ledger_df)
    assert collect_tuples(
        incremental_df.filter("total_amount != 0").drop("updated_at")
    ) == collect_tuples(recomputed_df.filter("total_amount != 0").drop("updated_at"))


def generate_large_ledger(num_rows):
    rng = random.Random(0)
    return [
        tx(rng.randbytes(16).hex(), external_tx_id=rng.randbytes(16).hex())
        for _ in range(num_rows)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_small_change_batch_shuffles_ledger_only_on_write(warehouse):
    ledger = generate_large_ledger(20_000)
    populate_warehouse(warehouse, {**BASE_TABLES, tables.LEDGER: ledger})
    changes = [
        change(1, old=ledger[0]),
        change(2, new=tx("new", external_tx_id=ledger[1]["external_tx_id"])),
    ]
    with warehouse.transaction(
        keep_pins=True
    ) as transaction, stored_frames() as stored_dfs:
        apply_changes(warehouse, make_df(tables.LEDGER_CHANGES, changes), enforce=True)
        transaction.wait()

    assert collect_mapping(
        warehouse.read(tables.CHANGE_OUTCOMES), "seq", "outcome"
    ) == {1: "APPLIED", 2: "DUPLICATE"}
    assert collect_tuples(warehouse.read(tables.LEDGER), "tx_id") == sorted(
        (row["tx_id"],) for row in ledger[1:]
    )
    assert sum(
        count_shuffled_rows(df) for _, df in stored_dfs if "tx_id" in df.columns
    ) < 1.5 * len(ledger)


@pytest.mark.usefixtures("no_broadcasts")
def test_deduplicating_by_external_id_does_not_shuffle_ledger():
    ledger = generate_large_ledger(5000)
    batch_df = materialize(
        make_df(
            tables.LEDGER, [ledger[0], tx("new", external_tx_id="x"), tx("without")]
        ).coalesce(1)
    )
    new_df = filter_new_rows(
        batch_df, materialize(make_df(tables.LEDGER, ledger)), tables.EXTERNAL_ID
    )
    assert count_shuffled_rows(new_df) < len(ledger) / 5
    assert collect_tuples(new_df, "tx_id") == [("new",), ("without",)]


def test_portfolios_are_revalued_only_at_ticks_with_changes(monkeypatch):
    ticks = Ticks(ago(hours=9), NOW, HOUR)
    captured_dfs = []
    original_values_by_tick = valuation._values_by_tick
    monkeypatch.setattr(
        valuation,
        "_values_by_tick",
        lambda df, grid: captured_dfs.append(df) or original_values_by_tick(df, grid),
    )
    amounts_df = make_df(
        f"user_id string, token_symbol string, signed_amount {tables.AMOUNT}, stored_at timestamp",
        [
            ("u1", "BTC", Decimal(1), ago(hours=8)),
            ("u1", "ETH", Decimal(2), ago(hours=2)),
        ],
    )
    quotes = [
        price("BTC", 10, ago(days=1)),
        price("ETH", 1, ago(days=1)),
        price("BTC", 20, ago(hours=5)),
    ]
    prices_df = make_df(tables.TOKEN_PRICES, quotes).selectExpr(
        "*", "fetched_at as stored_at"
    )
    values = collect_mapping(
        valuation.revalue_as_stored(amounts_df, prices_df, ticks),
        "calculated_at",
        "total_value_usd",
    )
    assert values == {
        ago(hours=8 - n): usd for n, usd in enumerate([10] * 3 + [20] * 3 + [22] * 3)
    }
    assert captured_dfs[0].count() == 4


@pytest.fixture
def serve(warehouse, deliver):
    """Return a function that delivers uploads and price payloads, then runs the service up to a given time."""

    def run_until(now, files=(), quotes=()):
        inputs = deliver(tables.UPLOAD_FILES, files), deliver(
            tables.PRICE_PAYLOADS, quotes
        )
        stream_service(
            warehouse, *inputs, ago(minutes=119), clock=lambda: now
        ).awaitTermination()

    return run_until


def make_upload_for_tokens(upload_id, uploaded_at, **symbols_by_external_id):
    records = [
        f"{external_id},{symbol},BUY,1,2025-03-01"
        for external_id, symbol in symbols_by_external_id.items()
    ]
    content = "\n".join(
        ["external_tx_id,token_symbol,tx_type,amount,occurred_at", *records]
    )
    return upload(upload_id, content, uploaded_at=uploaded_at)


def test_service_scans_existing_ids_once_and_detects_deletions(warehouse, serve):
    ledger = [tx("old", external_tx_id="old"), *generate_large_ledger(5000)]
    populate_warehouse(warehouse, {**BASE_TABLES, tables.LEDGER: ledger})
    serve(
        ago(minutes=115),
        [make_upload_for_tokens("first", ago(hours=2), old="NOPE", a="BTC")],
    )
    files = [
        make_upload_for_tokens("second", ago(hours=2), old="NOPE", a="BTC", b="BTC"),
        make_upload_for_tokens("unknown", None, a="NOPE"),
    ]
    rows_read = count_rows_read(lambda: serve(ago(minutes=110), files * 2))
    populate_warehouse(warehouse, {tables.LEDGER: ledger[1:]})
    serve(ago(minutes=105), [make_upload_for_tokens("freed", ago(hours=2), old="BTC")])

    assert collect_mapping(
        warehouse.read(tables.UPLOADS), "upload_id", "fatal", "inserted_rows"
    ) == {
        "first": (None, 1),
        "second": (None, 1),
        "unknown": ("UNKNOWN_TOKEN", 0),
        "freed": (None, 1),
    }
    assert len(ledger) <= rows_read < 1.5 * len(ledger)


def test_early_duplicate_and_empty_payloads_are_deferred_until_hourly_run(
    warehouse, serve
):
    populate_warehouse(
        warehouse, {**BASE_TABLES, tables.HOLDINGS: [("u1", "BTC", Decimal(1))]}
    )
    quotes = [
        payload(usd, f'{{"bitcoin":{{"usd":{usd}}}}}', ago(minutes=usd))
        for usd in (100, 70, 50, 10)
    ]
    serve(
        ago(minutes=118),
        quotes=[*quotes, payload(1, None, ago(minutes=110)), payload(2, "{}", None)],
    )
    serve(NOW, quotes=[*quotes, payload(3, "{}", NOW + HOUR)])

    expected_values = {
        ago(minutes=minutes): 0 if minutes > 60 else 70 if minutes else 10
        for minutes in range(0, 120, 15)
    }
    assert (
        collect_mapping(
            warehouse.read(tables.TICK_VALUES), "tick_at", "total_value_usd"
        )
        == expected_values
    )
    assert sorted(collect_tuples(warehouse.read(tables.TOKEN_PRICES), "price_usd")) == [
        (10,),
        (50,),
        (70,),
        (100,),
    ]
    assert collect_tuples(warehouse.read(tables.CURRENT_PRICES), "price_usd") == [(10,)]
    assert collect_tuples(warehouse.read(tables.REFUSED_PAYLOADS), "payload_id") == [
        (1,)
    ]
    assert collect_tuples(warehouse.read(tables.PRICE_PAYLOADS), "payload_id") == [(3,)]


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("10m", 2), ("-1", 3)])
def test_enforced_changes_limit_scans_of_external_ledger(
    warehouse, tmp_path, setting, broadcast_limit, scans
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    unchanged_rows = [
        *generate_large_ledger(20_000),
        tx("ownerless", user_id=None, external_tx_id="e"),
        tx("plain"),
    ]
    duplicate_rows = [tx("twice"), tx("twice", user_id="u2")]
    register_external_tables(
        warehouse,
        write_tables(tmp_path, {tables.LEDGER: unchanged_rows + duplicate_rows}),
        tables.LEDGER,
    )
    populate_warehouse(warehouse, BASE_TABLES)
    updated_row = tx("new", user_id=None, external_tx_id="e")
    changes = [
        change(1, old=duplicate_rows[0], actor_id=None),
        change(2, new=tx("rival", external_tx_id=unchanged_rows[0]["external_tx_id"])),
        change(3, new=tx("new")),
        change(4, tx("new"), updated_row, actor_id=None),
        change(5, old=tx("ownerless")),
        change(6, old=tx("absent")),
    ]
    rows_read = count_rows_read(
        lambda: apply_changes(
            warehouse, make_df(tables.LEDGER_CHANGES, changes * 2), enforce=True
        )
    )
    apply_changes(warehouse, make_df(tables.LEDGER_CHANGES, []), enforce=True)

    expected_outcomes = [
        "APPLIED",
        "DUPLICATE",
        "APPLIED",
        "APPLIED",
        "NOT_OWNER",
        "MISSING_ROW",
    ]
    assert collect_mapping(
        warehouse.read(tables.CHANGE_OUTCOMES), "seq", "outcome"
    ) == dict(enumerate(expected_outcomes, 1))
    assert collect_tuples(warehouse.read(tables.LEDGER)) == collect_tuples(
        make_df(tables.LEDGER, [*unchanged_rows, updated_row])
    )
    assert len(unchanged_rows) <= rows_read < (scans + 0.5) * len(unchanged_rows)
