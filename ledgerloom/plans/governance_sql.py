"""DuckDB SQL reference queries for ``governance``."""

from ledgerloom.plans.shared_sql import HOLDINGS_CTE, TX_TYPES

_USER_OWNED_TABLES = (
    "ledger",
    "upload_files",
    "value_history",
    "latest_values",
    "export_requests",
)
_UNION = "\nUNION ALL\n"

CHECK_CONSTRAINTS = _UNION.join(
    f"SELECT DISTINCT request_no, '{column}' AS column_name, '{rule}' AS rule FROM direct_inserts WHERE {column} {predicate}"
    for column, rule, predicate in [
        ("tx_type", "NOT_NULL", "IS NULL"),
        ("amount", "NOT_NULL", "IS NULL"),
        ("occurred_at", "NOT_NULL", "IS NULL"),
        ("tx_type", "ENUM", f"NOT IN {TX_TYPES}"),
        ("amount", "POSITIVE", "<= 0"),
    ]
)

FIND_ORPHANS = _UNION.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_value, count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_keys_sql}) GROUP BY {column}"""
    for column, parent_keys_sql, tables in [
        (
            "user_id",
            "SELECT user_id FROM app_users",
            (*_USER_OWNED_TABLES, "direct_inserts"),
        ),
        (
            "token_symbol",
            "SELECT symbol FROM tokens",
            ("ledger", "direct_inserts", "token_prices"),
        ),
    ]
    for table in tables
)

DUPLICATE_KEYS = """
SELECT user_id, external_tx_id, count(*) - count(request_no) AS stored_rows, count(request_no) AS request_rows,
       min(request_no) AS first_request_no
FROM (
    SELECT DISTINCT user_id, external_tx_id, request_no FROM direct_inserts
    UNION ALL
    SELECT user_id, external_tx_id, NULL FROM ledger
)
WHERE user_id IS NOT NULL AND external_tx_id IS NOT NULL
GROUP BY user_id, external_tx_id HAVING count(*) > 1
"""

OWNER_VISIBLE_ROWS = """
SELECT coalesce(viewer, 'anonymous') AS viewer_id,
       (SELECT count(*) FROM ledger WHERE user_id = viewer) AS ledger_rows,
       (SELECT count(DISTINCT token_symbol) FROM ledger WHERE user_id = viewer) AS holding_rows,
       (SELECT count(*) FROM upload_files WHERE user_id = viewer) AS upload_rows,
       (SELECT count(*) FROM value_history WHERE user_id = viewer) AS history_rows,
       (SELECT count(*) FROM latest_values WHERE user_id = viewer) AS latest_rows,
       (SELECT count(DISTINCT seq) FROM ledger_changes
        WHERE coalesce(new_row.user_id, old_row.user_id) = viewer) AS audit_rows,
       (SELECT count(*) FROM export_requests WHERE user_id = viewer) AS export_rows,
       (SELECT count(*) FROM tokens) AS token_rows,
       (SELECT count(*) FROM token_prices) AS price_rows
FROM (SELECT user_id AS viewer FROM app_users UNION ALL SELECT NULL)
"""

AUTHORIZE_CHANGES = """
SELECT DISTINCT seq, op, tx_id, actor_id, coalesce(CASE op
    WHEN 'INSERT' THEN new_row.user_id = actor_id
    WHEN 'DELETE' THEN old_row.user_id = actor_id
    ELSE old_row.user_id = actor_id AND new_row.user_id = actor_id END, false) AS allowed
FROM ledger_changes
"""

PURGE_DELETED_USERS = f"""
WITH {HOLDINGS_CTE}, closed AS (SELECT user_id AS closed_id FROM app_users WHERE deleted_at IS NOT NULL)
""" + _UNION.join(
    f"""SELECT '{table}' AS table_name, count(closed_id) AS rows_removed, count(*) - count(closed_id) AS rows_kept,
       count(DISTINCT closed_id) AS users_removed
FROM {table} LEFT JOIN closed ON user_id = closed_id"""
    for table in ("app_users", *_USER_OWNED_TABLES, "holdings")
)
