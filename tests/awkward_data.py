"""A small synthetic dataset that covers edge cases across all input tables.

It includes timestamps on and near boundaries, tied amounts and values, one hot position with a third of
the ledger rows, feeds with duplicate and missing rows, and nulls in every nullable column.
"""

import random
from datetime import timedelta
from decimal import Decimal

from ledgerloom import tables
from tests.builders import NOW, ago, change, payload, price, tx, upload, value

USER_IDS = [f"u{index:02}" for index in range(14)]
SYMBOLS = ["BTC", "btc", 'LP "A,B"', "Ж₮", "🜲", "ｚ", "OLD", "NEVER"]
AMOUNTS = [
    "1",
    "1",
    "1",
    "2",
    "0.5",
    "3",
    "1e-18",
    "0.123456789012345678",
    "1234567890.000000000000000001",
]
PRICES = ["1", "1.1", "0.99", "2", "4", "0.5", "0", "-3", "1e-10", "60000.0000000001"]
TIMESTAMP_OFFSETS = [timedelta(microseconds=offset) for offset in (-1, 0, 0, 0, 1)]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    ledger = [
        _random_transaction(rng, f"t{index:03}", f"e{index}") for index in range(500)
    ]
    rows_without_external_id = [row for row in ledger[:90] if not row["external_tx_id"]]
    ledger += [
        {**row, "tx_id": f"again{row['tx_id']}", "source_file_id": "f9"}
        for row in rows_without_external_id
    ]
    ledger += _random_transfer_pairs(rng)
    return {
        tables.APP_USERS: [
            {
                "user_id": user_id,
                "created_at": _value_or_null(rng, _random_day(rng)),
                "deleted_at": _value_or_null(rng, NOW, 0.8),
            }
            for user_id in USER_IDS[:-1] + ["idle"]
        ],
        tables.TOKENS: [
            {
                "token_id": symbol,
                "symbol": symbol,
                "feed_id": f"id-{symbol}",
                "decimals": 8,
                "is_active": symbol != "OLD",
            }
            for symbol in SYMBOLS
        ],
        tables.TOKEN_LISTINGS: [
            {
                "listing_no": index * 3,
                "symbol": _value_or_null(
                    rng, rng.choice(["BTC", *(f"S{i}" for i in range(30))])
                ),
                "feed_id": _value_or_null(
                    rng, rng.choice(["id-btc", *(f"f{i}" for i in range(30))])
                ),
                "decimals": _value_or_null(rng, 6, 0.5),
                "is_active": _value_or_null(rng, False, 0.5),
            }
            for index in range(120)
        ],
        tables.LEDGER: ledger,
        tables.LEDGER_CHANGES: _with_duplicates(rng, _random_changes(rng, ledger)),
        tables.DIRECT_INSERTS: _with_duplicates(
            rng, [_random_request(rng, index) for index in range(150)]
        ),
        tables.UPLOAD_FILES: [
            _random_upload(rng, f"up{index:02}") for index in range(40)
        ],
        tables.PRICE_PAYLOADS: _with_duplicates(
            rng, [_random_payload(rng, index) for index in range(60)]
        ),
        tables.TOKEN_PRICES: [
            price(symbol, "1" if symbol == "ｚ" else rng.choice(PRICES), fetched_at)
            for symbol in SYMBOLS[:-1]
            for fetched_at in sorted(
                {_random_day(rng) for _ in range(25)}
                | {_random_recent_time(rng) for _ in range(3 * (symbol < "O"))}
            )
            if fetched_at < NOW
        ],
        tables.VALUE_HISTORY: [
            value(user_id, rng.randrange(-2, 40), calculated_at)
            for calculated_at in _random_valuation_times(rng)
            for user_id in USER_IDS[2:] + ["gone"]
            if rng.random() < 0.7
            and (user_id != "u03" or calculated_at >= ago(hours=30))
        ],
        tables.LATEST_VALUES: [
            value(
                user_id,
                rng.randrange(-1, 5),
                ago(hours=13),
                _value_or_null(rng, rng.randrange(-2, 3)),
            )
            for user_id in USER_IDS[1:-2] + ["gone", "idle"]
        ],
        tables.EXPORT_REQUESTS: [
            {
                "request_id": f"r{index}",
                "user_id": _value_or_null(rng, rng.choice(USER_IDS[:4] + ["idle"])),
                "export_format": rng.choice(tables.EXPORT_FORMATS),
                "status": rng.choice(("PENDING", "PENDING", *tables.EXPORT_STATUSES)),
                "created_at": _value_or_null(rng, ago(hours=rng.randrange(3)), 0.6),
                "completed_at": _value_or_null(rng, ago(days=1), 0.5),
            }
            for index in range(40)
        ],
    }


def _value_or_null(rng, non_null_value, null_probability=0.08):
    return None if rng.random() < null_probability else non_null_value


def _random_day(rng):
    return ago(
        days=rng.choice([0, 1, 7, 31, 59, 90, 500, *rng.sample(range(-1, 95), 14)])
    ) + rng.choice(TIMESTAMP_OFFSETS)


def _random_recent_time(rng):
    return ago(minutes=30 * rng.randrange(26)) + rng.choice(TIMESTAMP_OFFSETS)


def _random_valuation_times(rng):
    return sorted(
        {_random_day(rng) - timedelta(days=2) for _ in range(12)}
        | {ago(hours=h) for h in (12, 24, 30, 48)}
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_transaction(rng, tx_id, external_tx_id):
    is_hot_key = rng.random() < 1 / 3
    return tx(
        tx_id,
        rng.choice(tables.TX_TYPES),
        rng.choice(AMOUNTS[:-1] if is_hot_key else AMOUNTS),
        "u00" if is_hot_key else _value_or_null(rng, rng.choice(USER_IDS)),
        "BTC" if is_hot_key else _value_or_null(rng, rng.choice(SYMBOLS)),
        external_tx_id=_value_or_null(rng, external_tx_id, 0.3),
        fee=_value_or_null(rng, Decimal("1e-9"), 0.5),
        occurred_at=_random_day(rng),
        source_file_id=rng.choice([None, "f1", "f9"]),
        created_at=_value_or_null(rng, _random_day(rng)),
    )


def _random_transfer_pairs(rng):
    rows = []
    for index in range(40):
        amount = rng.choice([77, 78, 100 + index])
        sent_at = ago(days=20, minutes=30 * rng.randrange(20))
        received_at = (
            sent_at
            + timedelta(minutes=rng.choice([0, 10, 30]))
            + rng.choice(TIMESTAMP_OFFSETS)
        )
        sender, receiver = rng.choices(
            rng.choice([USER_IDS[:3], USER_IDS[3:9], USER_IDS[9:]]), k=2
        )
        rows.append(
            tx(f"out{index}", "TRANSFER_OUT", amount, sender, occurred_at=sent_at)
        )
        rows.append(
            tx(f"in{index}", "TRANSFER_IN", amount, receiver, occurred_at=received_at)
        )
    return rows


def _random_changes(rng, ledger):
    current_rows = {row["tx_id"]: row for row in ledger[:25]} | {
        f"new{index}": None for index in range(10)
    }
    changes = []
    for seq in range(0, 600, 3):
        tx_id = "t000" if rng.random() < 1 / 3 else rng.choice(list(current_rows))
        old_row = current_rows[tx_id]
        random_row = _random_transaction(rng, tx_id, f"c{seq}")
        if tx_id.startswith("new"):
            random_row["user_id"] = tx_id
        new_row = (
            rng.choice(
                [None, old_row, random_row, {**old_row, "amount": random_row["amount"]}]
            )
            if old_row
            else random_row
        )
        current_rows[tx_id] = new_row
        if rng.random() < 0.93:
            changes.append(
                change(
                    seq,
                    old_row,
                    new_row,
                    _value_or_null(rng, rng.choice(USER_IDS[:8])),
                    _random_recent_time(rng),
                )
            )
    return changes


def _random_request(rng, request_no):
    row = _random_transaction(rng, None, f"e{rng.randrange(25)}")
    invalid_fields = [
        ("tx_type", "buy"),
        ("tx_type", None),
        ("amount", Decimal(0)),
        ("amount", None),
        ("occurred_at", None),
    ]
    invalid_fields += [
        ("token_symbol", "BTC "),
        ("token_symbol", ""),
        ("external_tx_id", ""),
    ]
    row.update(field for field in invalid_fields if rng.random() < 0.05)
    return {**row, "request_no": request_no, "received_at": _random_recent_time(rng)}


def _random_upload(rng, upload_id):
    def random_field_value(column):
        typical_values, edge_case_values = {
            "external_tx_id": (
                [f"e{rng.randrange(12)}", ""],
                ['" e1"', '"two\nlines"', '""'],
            ),
            "token_symbol": (["BTC", " btc\t", '"LP ""A,B"""'], ["", "NOPE"]),
            "tx_type": (tables.TX_TYPES, ["", "SWAP"]),
            "amount": (
                ["1", "+2.5", "1e3", ".5", "5e-19"],
                ["0", "1e20", "1e-19", "NaN", '"1,000"', "-1"],
            ),
            "occurred_at": (
                ["2025-03-01", "2025-03-01 10:00", "2025-03-01T10:00:00.25+05:30"],
                ["2025-02-30", "10:00:00"],
            ),
            "fee": (["9", "\\"], ['"', "1,2"]),
        }[column]
        return rng.choice(edge_case_values if rng.random() < 0.06 else typical_values)

    columns = [
        "external_tx_id",
        "token_symbol",
        "tx_type",
        "amount",
        "occurred_at",
        "fee",
    ]
    columns = rng.sample(columns, rng.choice([5, 6, 6, 6]))
    lines = [
        ",".join(columns),
        "",
        *(",".join(map(random_field_value, columns)) for _ in range(rng.randrange(9))),
    ]
    content = (
        rng.choice(["\n", "\r\n"]).join(lines)
        if rng.random() < 0.9
        else rng.choice([None, ""])
    )
    user_id = rng.choice(["u00", "u00", "u01", "idle", "u02", "u13"])
    return upload(upload_id, content, user_id, ago(hours=rng.randrange(3)))


def _random_payload(rng, payload_id):
    entries = [
        f'{{"usd":{usd}}}' for usd in [*PRICES, "1.21", "5e-11", "1e40", "null", '"1"']
    ] + ["1", "{}"]
    members = [
        f'"id-{symbol.replace('"', '\\"')}":{rng.choice(entries)}'
        for symbol in [*SYMBOLS[:-1], "other"]
    ]
    body = "{" + ",".join(rng.sample(members, 5)) + "}"
    if rng.random() < 0.15:
        body = rng.choice([None, "12", body[:-2], f"[{body}]", f"{body} trailing"])
    return payload(
        payload_id,
        body,
        _random_recent_time(rng),
        rng.choice([200] * 12 + [299, 300, None]),
    )
