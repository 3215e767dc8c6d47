"""Names, schemas and keys of every table the library reads or writes. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

AMOUNT = "decimal(38,18)"
USD = "decimal(38,10)"

# Allowed values for enum-like string columns.
TX_TYPES = ("BUY", "SELL", "TRANSFER_IN", "TRANSFER_OUT", "AIRDROP", "STAKE", "UNSTAKE")
INFLOW_TYPES = ("BUY", "TRANSFER_IN", "AIRDROP", "UNSTAKE")
UPLOAD_STATUSES = ("UPLOADED", "PROCESSING", "COMPLETED", "FAILED", "PARTIAL")
EXPORT_FORMATS = ("CSV", "JSON")
EXPORT_STATUSES = ("PENDING", "GENERATING", "READY", "FAILED")

POSITION = ["user_id", "token_symbol"]
EXTERNAL_ID = ["user_id", "external_tx_id"]


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: column names, Spark types and key columns.

    Rows are sorted by the ``sorted_by`` columns within each file so that lookups can skip row groups.
    Growing tables are partitioned on ``partitioned_by``: by day for timestamps, or by hash bucket for IDs.
    """

    name: str
    columns: dict[str, str]
    key: list[str]
    sorted_by: Sequence[str] = ()
    partitioned_by: str | None = None

    @property
    def ddl(self) -> str:
        return _to_ddl(self.columns)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


TRANSACTION_FIELDS = {
    "user_id": "string",
    "external_tx_id": "string",
    "token_symbol": "string",
    "tx_type": "string",
    "amount": AMOUNT,
    "fee": AMOUNT,
    "occurred_at": "timestamp",
    "source_file_id": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

# Raw input tables.

TOKEN_LISTINGS = Table(
    "token_listings",
    {
        "listing_no": "bigint",
        "symbol": "string",
        "name": "string",
        "feed_id": "string",
        "decimals": "int",
        "is_active": "boolean",
    },
    key=["listing_no"],
)
UPLOAD_MANIFEST = Table(
    "upload_manifest",
    {
        "upload_id": "string",
        "user_id": "string",
        "file_path": "string",
        "uploaded_at": "timestamp",
    },
    key=["upload_id"],
)
UPLOAD_FILES = Table(
    "upload_files", {**UPLOAD_MANIFEST.columns, "content": "string"}, key=["upload_id"]
)
DIRECT_INSERTS = Table(
    "direct_inserts",
    {
        "request_no": "bigint",
        "user_id": "string",
        "external_tx_id": "string",
        "token_symbol": "string",
        "tx_type": "string",
        "amount": AMOUNT,
        "fee": AMOUNT,
        "occurred_at": "timestamp",
        "received_at": "timestamp",
    },
    key=["request_no"],
)
LEDGER_CHANGES = Table(
    "ledger_changes",
    {
        "seq": "bigint",
        "op": "string",
        "tx_id": "string",
        "actor_id": "string",
        "old_row": f"struct<{_to_ddl(TRANSACTION_FIELDS)}>",
        "new_row": f"struct<{_to_ddl(TRANSACTION_FIELDS)}>",
        "changed_at": "timestamp",
    },
    key=["seq"],
)
PRICE_PAYLOADS = Table(
    "price_payloads",
    {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "source": "string",
        "http_status": "int",
        "body": "string",
    },
    key=["payload_id"],
)

# Service state tables.

APP_USERS = Table(
    "app_users",
    {"user_id": "string", "created_at": "timestamp", "deleted_at": "timestamp"},
    key=["user_id"],
    partitioned_by="user_id",
)
TOKENS = Table(
    "tokens",
    {
        "token_id": "string",
        "symbol": "string",
        "name": "string",
        "feed_id": "string",
        "decimals": "int",
        "is_active": "boolean",
        "created_at": "timestamp",
        "listing_no": "bigint",
    },
    key=["token_id"],
)
LEDGER = Table(
    "ledger",
    {"tx_id": "string", **TRANSACTION_FIELDS},
    key=["tx_id"],
    sorted_by=POSITION,
    partitioned_by="user_id",
)
HOLDINGS = Table(
    "holdings",
    {
        "user_id": "string",
        "token_symbol": "string",
        "total_amount": AMOUNT,
        "updated_at": "timestamp",
    },
    key=POSITION,
    sorted_by=POSITION,
    partitioned_by="user_id",
)
UPLOADS = Table(
    "uploads",
    {
        "upload_id": "string",
        "user_id": "string",
        "filename": "string",
        "status": "string",
        "total_rows": "bigint",
        "processed_rows": "bigint",
        "invalid_rows": "bigint",
        "inserted_rows": "bigint",
        "fatal": "string",
        "fatal_row_no": "bigint",
        "uploaded_at": "timestamp",
        "completed_at": "timestamp",
    },
    key=["upload_id"],
    partitioned_by="user_id",
)
UPLOAD_ERRORS = Table(
    "upload_errors",
    {
        "upload_id": "string",
        "row_no": "bigint",
        "user_id": "string",
        "errors": "array<string>",
    },
    key=["upload_id", "row_no"],
    sorted_by=["upload_id", "row_no"],
)
TOKEN_PRICES = Table(
    "token_prices",
    {
        "token_symbol": "string",
        "price_usd": USD,
        "source": "string",
        "fetched_at": "timestamp",
        "payload_id": "bigint",
    },
    key=["token_symbol", "fetched_at"],
    partitioned_by="fetched_at",
)
VALUE_HISTORY = Table(
    "value_history",
    {"user_id": "string", "total_value_usd": USD, "calculated_at": "timestamp"},
    key=["user_id", "calculated_at"],
    partitioned_by="calculated_at",
)
BASELINE_VALUES = Table("baseline_values", VALUE_HISTORY.columns, key=["user_id"])
LATEST_VALUES = Table(
    "latest_values",
    {
        "user_id": "string",
        "total_value_usd": USD,
        "pct_gain_24h": USD,
        "calculated_at": "timestamp",
    },
    key=["user_id"],
)
LEADERBOARD_SNAPSHOTS = Table(
    "leaderboard_snapshots",
    {
        "snapshot_at": "timestamp",
        "user_id": "string",
        "rank": "int",
        "total_value_usd": USD,
        "pct_gain_24h": USD,
    },
    key=["snapshot_at", "user_id"],
    partitioned_by="snapshot_at",
)
AUDIT_LOG = Table(
    "audit_log",
    {
        "seq": "bigint",
        "audit_id": "string",
        "user_id": "string",
        "entity_type": "string",
        "entity_id": "string",
        "action": "string",
        "metadata": "string",
        "created_at": "timestamp",
    },
    key=["audit_id"],
    partitioned_by="created_at",
)
EXPORT_REQUESTS = Table(
    "export_requests",
    {
        "request_id": "string",
        "user_id": "string",
        "export_format": "string",
        "status": "string",
        "result_url": "string",
        "created_at": "timestamp",
        "completed_at": "timestamp",
    },
    key=["request_id"],
    partitioned_by="user_id",
)

# Processing outcomes for each input. Jobs check these tables to stay idempotent.

REFUSED_LISTINGS = Table(
    "refused_listings", {"listing_no": "bigint", "reason": "string"}, key=["listing_no"]
)
REFUSED_PAYLOADS = Table(
    "refused_payloads",
    {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "source": "string",
        "http_status": "int",
        "reason": "string",
    },
    key=["payload_id"],
    partitioned_by="fetched_at",
)
INSERT_OUTCOMES = Table(
    "insert_outcomes",
    {
        "request_no": "bigint",
        "user_id": "string",
        "outcome": "string",
        "tx_id": "string",
        "signed_amount": AMOUNT,
        "holding_after": AMOUNT,
    },
    key=["request_no"],
    partitioned_by="request_no",
)
CHANGE_OUTCOMES = Table(
    "change_outcomes",
    {
        "seq": "bigint",
        "tx_id": "string",
        "outcome": "string",
        **{name: TRANSACTION_FIELDS[name] for name in (*POSITION, "tx_type", "amount")},
        "changed_at": "timestamp",
    },
    key=["seq"],
    partitioned_by="changed_at",
)
COUNTED_CHANGES = Table(
    "counted_changes",
    {"seq": "bigint", "changed_at": "timestamp"},
    key=["seq"],
    partitioned_by="changed_at",
)
LAST_TRANSACTION_CHANGES = Table(
    "last_transaction_changes",
    {"tx_id": "string", "last_seq": "bigint"},
    key=["tx_id"],
    partitioned_by="tx_id",
)
LAST_HOLDING_CHANGES = Table(
    "last_holding_changes",
    {
        "user_id": "string",
        "token_symbol": "string",
        "last_seq": "bigint",
        "updated_at": "timestamp",
        "is_removal": "boolean",
    },
    key=POSITION,
    partitioned_by="user_id",
)

# Materialized reports.

LEDGER_VERSIONS = Table(
    "ledger_versions",
    {
        "tx_id": "string",
        "version": "int",
        "user_id": "string",
        "token_symbol": "string",
        "tx_type": "string",
        "amount": AMOUNT,
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "ended_by": "string",
    },
    key=["tx_id", "version"],
)
MONTHLY_STATEMENTS = Table(
    "monthly_statements",
    {
        "user_id": "string",
        "token_symbol": "string",
        "month": "date",
        "opening": AMOUNT,
        "inflow": AMOUNT,
        "outflow": AMOUNT,
        "closing": AMOUNT,
        "tx_count": "bigint",
        "closing_value_usd": USD,
    },
    key=[*POSITION, "month"],
    sorted_by=["month", *POSITION],
    partitioned_by="month",
)
SEGMENT_PROFILES = Table(
    "segment_profiles",
    {"segment": "int", "user_count": "bigint", "mean_mix": "map<string, double>"},
    key=["segment"],
)
USER_SEGMENTS = Table(
    "user_segments",
    {"user_id": "string", "segment": "int", "squared_distance": "double"},
    key=["user_id"],
)

# Tables maintained by the streaming jobs.

OPENING_IDS = Table(
    "opening_ids",
    dict.fromkeys(EXTERNAL_ID, "string"),
    key=EXTERNAL_ID,
    partitioned_by="user_id",
)
TICK_VALUES = Table(
    "tick_values",
    {"tick_at": "timestamp", **LATEST_VALUES.columns},
    key=["tick_at", "user_id"],
    partitioned_by="tick_at",
)
CHANGES_IN_FLOWS = Table(
    "changes_in_flows",
    COUNTED_CHANGES.columns,
    key=["seq"],
    partitioned_by="changed_at",
)
CHANGES_IN_SESSIONS = Table(
    "changes_in_sessions",
    COUNTED_CHANGES.columns,
    key=["seq"],
    partitioned_by="changed_at",
)
OPENING_VALUES = Table("opening_values", LATEST_VALUES.columns, key=LATEST_VALUES.key)
CURRENT_PRICES = Table("current_prices", TOKEN_PRICES.columns, key=["token_symbol"])
VALUED_PRICES = Table("valued_prices", CURRENT_PRICES.columns, key=CURRENT_PRICES.key)
LIVE_VALUES = Table(
    "live_values",
    {"user_id": "string", "total_value_usd": USD},
    key=["user_id"],
    partitioned_by="user_id",
)
# These two tables store quotes as received, including duplicate and conflicting ones, so they have no key.
LIVE_QUOTES = Table(
    "live_quotes", TOKEN_PRICES.columns, key=[], partitioned_by="fetched_at"
)
POSITIVE_QUOTES = Table(
    "positive_quotes", TOKEN_PRICES.columns, key=[], partitioned_by="fetched_at"
)
LAST_POSITIVE_QUOTES = Table(
    "last_positive_quotes", TOKEN_PRICES.columns, key=["token_symbol"]
)
PRICED_REQUESTS = Table(
    "priced_requests",
    {
        "request_no": "bigint",
        "token_symbol": "string",
        "amount": AMOUNT,
        "received_at": "timestamp",
        "price_usd": USD,
        "quoted_at": "timestamp",
        "value_usd": USD,
    },
    key=["request_no"],
    partitioned_by="received_at",
)
PRICE_ALERTS = Table(
    "price_alerts",
    {
        "token_symbol": "string",
        "fetched_at": "timestamp",
        "price_usd": USD,
        "previous_at": "timestamp",
        "previous_usd": USD,
        "direction": "string",
    },
    key=TOKEN_PRICES.key,
    partitioned_by="fetched_at",
)
TOKEN_FLOWS = Table(
    "token_flows",
    {
        "window_start": "timestamp",
        "token_symbol": "string",
        "tx_count": "bigint",
        "inflow": AMOUNT,
        "outflow": AMOUNT,
        "net_flow": AMOUNT,
    },
    key=["window_start", "token_symbol"],
    partitioned_by="window_start",
)
EDIT_SESSIONS = Table(
    "edit_sessions",
    {
        "actor_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "inserts": "bigint",
        "updates": "bigint",
        "deletes": "bigint",
        "foreign_changes": "bigint",
    },
    key=["actor_id", "started_at"],
    partitioned_by="ended_at",
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
