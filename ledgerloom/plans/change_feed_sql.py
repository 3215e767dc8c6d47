"""DuckDB SQL reference queries for ``change_feed``."""

from ledgerloom.plans.shared_sql import (
    FEED_CTE,
    HOLDINGS_CTE,
    MOVEMENTS_CTE,
    signed_amount,
)
from ledgerloom.tables import TRANSACTION_FIELDS


def _as_text(struct_col: str, field: str) -> str:
    if TRANSACTION_FIELDS[field] == "timestamp":
        return f"strftime({struct_col}.{field} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')"
    return f"{struct_col}.{field}::VARCHAR"


_EVENTS_CTE = f"""{FEED_CTE},
history AS (
    SELECT tx_id, struct_pack({", ".join(TRANSACTION_FIELDS)}) AS new_row, created_at AS changed_at FROM ledger
    UNION ALL BY NAME
    SELECT * FROM feed
)"""

APPLY_LEDGER_CHANGES = f"WITH {FEED_CTE} SELECT * EXCLUDE (last_seq), {signed_amount()} AS signed_amount FROM merged"

MAINTAIN_HOLDINGS = f"""
WITH {HOLDINGS_CTE}, {FEED_CTE},
net AS (
    SELECT user_id, token_symbol, sum(delta) AS delta, arg_max(changed_at, seq) AS changed_at,
           arg_max(is_removal, seq) AS is_removal
    FROM deltas GROUP BY ALL
)
SELECT user_id, token_symbol, coalesce(h.total_amount, 0) + coalesce(delta, 0) AS total_amount,
       coalesce(changed_at, updated_at) AS updated_at
FROM holdings AS h FULL JOIN net USING (user_id, token_symbol)
WHERE NOT coalesce(is_removal AND coalesce(h.total_amount, 0) + delta = 0, false)
"""

LEDGER_VERSIONS = f"""
WITH {_EVENTS_CTE}
SELECT tx_id, (count(new_row) OVER in_order)::INT AS version, new_row.user_id, new_row.token_symbol,
       new_row.tx_type, new_row.amount, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       lead(op) OVER in_order AS ended_by
FROM history
WINDOW in_order AS (PARTITION BY tx_id ORDER BY seq NULLS FIRST)
QUALIFY new_row IS NOT NULL
"""

AUDIT_FIELD_CHANGES = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT seq, '{field}' AS field_name, tx_id, actor_id, changed_at,
       {_as_text("old_row", field)} AS old_value, {_as_text("new_row", field)} AS new_value
FROM ledger_changes
WHERE old_row IS NOT NULL AND new_row IS NOT NULL AND old_row.{field} IS DISTINCT FROM new_row.{field}"""
    for field in TRANSACTION_FIELDS
)

CHANGE_FEED_BREAKS = f"""
WITH {_EVENTS_CTE},
steps AS (
    SELECT *, lag(new_row) OVER in_order AS state, lag(seq) OVER in_order AS previous_seq
    FROM history WINDOW in_order AS (PARTITION BY tx_id ORDER BY seq NULLS FIRST)
)
SELECT seq, tx_id,
       CASE WHEN old_row IS NULL THEN 'ALREADY_EXISTS' WHEN state IS NULL THEN 'MISSING_ROW'
            ELSE 'STALE_OLD_ROW' END AS problem,
       previous_seq
FROM steps WHERE seq IS NOT NULL AND old_row IS DISTINCT FROM state
"""

RECONCILE_HOLDINGS = f"""
WITH {MOVEMENTS_CTE}, {FEED_CTE},
totals AS (
    SELECT user_id, token_symbol, sum(kept) AS maintained_amount, sum(counted) AS recounted_amount FROM (
        SELECT user_id, token_symbol, signed_amount AS kept, 0 AS counted FROM moves
        UNION ALL
        SELECT user_id, token_symbol, delta, 0 FROM deltas
        UNION ALL
        SELECT user_id, token_symbol, 0, {signed_amount()} FROM merged
    ) WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL GROUP BY ALL
)
SELECT *, maintained_amount - recounted_amount AS drift FROM totals WHERE drift != 0
"""
