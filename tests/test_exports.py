import csv
import json
from decimal import Decimal

from ledgerloom.jobs.exports import (
    fulfil_export_requests,
    queue_export_requests,
    write_positions_csv,
    write_positions_json,
)
from ledgerloom.operators.exports import export_csv, export_json
from ledgerloom.operators.valuation import value_positions
from ledgerloom.tables import APP_USERS, EXPORT_REQUESTS, HOLDINGS, TOKEN_PRICES
from tests.builders import (
    NOW,
    USERS,
    ago,
    populate_warehouse,
    make_df,
    collect_mapping,
    price,
    collect_tuples,
)

SPECIAL_CHAR_SYMBOL = ' a"b,\\\n🜲'
HEADER = '"token_symbol","total_amount","value_usd"'
EXPORTED_ROWS = [
    {
        "token_symbol": SPECIAL_CHAR_SYMBOL,
        "total_amount": "-0.000000000000000001",
        "value_usd": "0.0000000000",
    },
    {"token_symbol": "BTC", "total_amount": "0.004000000000000000", "value_usd": None},
]


def positions():
    holdings = make_df(
        HOLDINGS,
        [
            ("u1", "BTC", Decimal("0.004")),
            ("u1", SPECIAL_CHAR_SYMBOL, Decimal("-1e-18")),
        ],
    )
    return value_positions(
        holdings, make_df(TOKEN_PRICES, [price(SPECIAL_CHAR_SYMBOL, 1, NOW)])
    )


def test_export_csv_returns_one_document_per_user():
    lines = [
        HEADER,
        '" a""b,\\\n🜲","-0.000000000000000001","0.0000000000"',
        '"BTC","0.004000000000000000",',
    ]
    documents = collect_mapping(
        export_csv(make_df(APP_USERS, USERS), positions()), "user_id", "document"
    )
    assert documents == {"u1": "\n".join(lines), "u2": HEADER}


def test_export_json_returns_one_document_per_user():
    documents = collect_mapping(
        export_json(make_df(APP_USERS, USERS), positions()), "user_id", "document"
    )
    assert documents == {
        "u1": json.dumps(EXPORTED_ROWS, ensure_ascii=False, separators=(",", ":")),
        "u2": "[]",
    }


def test_csv_and_json_files_round_trip(tmp_path):
    write_positions_csv(positions(), str(tmp_path / "csv"))
    write_positions_json(positions(), str(tmp_path / "json"))
    csv_rows = [
        row
        for path in tmp_path.glob("csv/*.csv")
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]
    json_rows = [
        json.loads(line)
        for path in tmp_path.glob("json/*.json")
        for line in path.read_text().splitlines()
    ]
    expected = [{"user_id": "u1", **row} for row in EXPORTED_ROWS]
    assert sorted(json_rows, key=str) == expected
    assert sorted(csv_rows, key=str) == [
        {**row, "value_usd": row["value_usd"] or ""} for row in expected
    ]


def test_each_run_processes_only_ten_oldest_pending_requests(warehouse):
    pending = {"user_id": "u2", "export_format": "JSON", "status": "PENDING"}
    requests = [
        {**pending, "request_id": f"r{n}", "created_at": ago(days=n)} for n in range(12)
    ]
    populate_warehouse(warehouse, {EXPORT_REQUESTS: requests})
    for hours in (2, 1, 0):
        fulfil_export_requests(warehouse, ago(hours=hours))
    actual = collect_mapping(
        warehouse.read(EXPORT_REQUESTS),
        "request_id",
        "status",
        "result_url",
        "completed_at",
    )
    empty_array_url = "data:application/json;base64,W10="
    assert actual == {
        f"r{n}": ("READY", empty_array_url, ago(hours=1 if n < 2 else 2))
        for n in range(12)
    }


def test_queue_deduplicates_and_rejects_invalid_requests(warehouse):
    requests = make_df(
        EXPORT_REQUESTS, [("a", "u1", "CSV"), ("a", "u1", "CSV"), ("b", "u1", "PDF")]
    )
    assert collect_tuples(queue_export_requests(warehouse, requests, ago(hours=1))) == [
        ("b", "export_format", "ENUM")
    ]
    fulfil_export_requests(warehouse, NOW)
    queue_export_requests(warehouse, requests, NOW)
    assert collect_tuples(warehouse.read(EXPORT_REQUESTS), "status", "created_at") == [
        ("READY", ago(hours=1))
    ]
