"""Shorthand for small input tables."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.prices import get_latest_quotes
from ledgerloom.tables import (
    APP_USERS,
    CURRENT_PRICES,
    INFLOW_TYPES,
    TOKEN_PRICES,
    TOKENS,
    TRANSACTION_FIELDS,
    Table,
)

getcontext().prec = 100

NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)

CATALOGUE = [
    {
        "token_id": symbol.lower(),
        "symbol": symbol,
        "feed_id": feed_id,
        "decimals": 18,
        "is_active": True,
    }
    for symbol, feed_id in [
        ("BTC", "bitcoin"),
        ("ETH", "ethereum"),
        ("USDC", "usd-coin"),
    ]
]
USERS = [{"user_id": "u1"}, {"user_id": "u2"}]
BASE_TABLES = {TOKENS: CATALOGUE, APP_USERS: USERS}


class Stop(Exception):
    """Stands for a job being killed."""


def ago(**duration):
    return NOW - timedelta(**duration)


def dollars(value):
    return Decimal(value).quantize(Decimal("1e-10"), ROUND_HALF_UP)


def signed_amount(transaction):
    return (
        transaction["amount"]
        if transaction["tx_type"] in INFLOW_TYPES
        else -transaction["amount"]
    )


def price_at(prices, token_symbol, at):
    earlier = [
        row
        for row in prices
        if row["token_symbol"] == token_symbol and row["fetched_at"] <= at
    ]
    return (
        max(earlier, key=lambda row: row["fetched_at"])["price_usd"]
        if earlier
        else None
    )


def tx(tx_id, tx_type="BUY", amount=1, user_id="u1", token_symbol="BTC", **fields):
    defaults = {
        **dict.fromkeys(TRANSACTION_FIELDS),
        "occurred_at": ago(days=10),
        "created_at": ago(days=10),
    }
    given = {
        "tx_type": tx_type,
        "amount": Decimal(amount),
        "user_id": user_id,
        "token_symbol": token_symbol,
    }
    return {**defaults, "tx_id": tx_id, **given, **fields}


def change(seq, old=None, new=None, actor_id="u1", changed_at=NOW):
    op = "UPDATE" if old and new else "INSERT" if new else "DELETE"
    sides = {"tx_id": (new or old)["tx_id"], "old_row": old, "new_row": new}
    return {
        "seq": seq,
        "op": op,
        "actor_id": actor_id,
        "changed_at": changed_at,
        **sides,
    }


def price(token_symbol, usd, fetched_at):
    return {
        "token_symbol": token_symbol,
        "price_usd": Decimal(usd),
        "source": "feed",
        "fetched_at": fetched_at,
    }


def payload(payload_id, body, fetched_at=NOW, http_status=200):
    answer = {"http_status": http_status, "body": body}
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at,
        "source": "feed",
        **answer,
    }


def value(user_id, usd, calculated_at, gain=None):
    gain = None if gain is None else Decimal(gain)
    return {
        "user_id": user_id,
        "total_value_usd": Decimal(usd),
        "calculated_at": calculated_at,
        "pct_gain_24h": gain,
    }


def upload(upload_id, content, user_id="u1", uploaded_at=NOW):
    file = {"file_path": f"inbox/{upload_id}.csv", "content": content}
    return {
        "upload_id": upload_id,
        "user_id": user_id,
        "uploaded_at": uploaded_at,
        **file,
    }


def make_arrow_table(schema, rows):
    """``schema`` is a table or DDL, and each row a dict or a tuple."""
    fields = StructType.fromDDL(schema.ddl if isinstance(schema, Table) else schema)
    named = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(named, to_arrow_schema(fields))


def make_df(schema, rows):
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder, contents):
    for table, rows in contents.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def populate_warehouse(warehouse, contents):
    with warehouse.transaction() as transaction:
        for table, rows in contents.items():
            transaction.replace(table, make_df(table, rows).coalesce(1))
        if TOKEN_PRICES in contents and transaction.has(CURRENT_PRICES):
            transaction.replace(
                CURRENT_PRICES, get_latest_quotes(transaction.read(TOKEN_PRICES))
            )


def collect_records(rows):
    return rows.toArrow().to_pylist()


def collect_tuples(rows, *columns):
    """The given columns of all rows, in a repeatable order."""
    return sorted(
        (tuple(row.values()) for row in collect_records(rows.select(*columns or "*"))),
        key=str,
    )


def collect_mapping(rows, key, *columns):
    """From each value of a unique column to one other column, or to a tuple of several."""
    found = collect_tuples(rows, key, *columns)
    assert len({row[0] for row in found}) == len(found)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in found}


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
