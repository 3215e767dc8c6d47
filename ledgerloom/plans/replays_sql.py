"""DuckDB reference SQL for the final output of the streams in ``replays``."""

from ledgerloom.plans.intake_sql import IMPORT_CTE
from ledgerloom.plans.shared_sql import (
    AS_OF,
    FEED_CTE,
    HOLDINGS_CTE,
    INFLOW_TYPES,
    QUOTES_CTE,
    percent_gain,
    latest_prices_cte,
    product,
    rank,
    sum_of_products,
)

STREAM_CSV_IMPORTS = f"""
WITH {IMPORT_CTE}
SELECT upload_id, user_id, status, total_rows, processed_rows, invalid_rows,
       (sum(inserted_rows) OVER (PARTITION BY user_id))::BIGINT AS owner_inserted_rows
FROM reports
"""

STREAM_HOLDINGS = f"""
WITH {HOLDINGS_CTE}, {FEED_CTE}
SELECT user_id, token_symbol, coalesce(max(h.total_amount), 0) + sum(delta) AS total_amount, max(seq) AS last_seq,
       coalesce(max(h.total_amount), 0) + sum(delta) = 0 AND arg_max(is_removal, seq) AS removed
FROM deltas LEFT JOIN holdings AS h USING (user_id, token_symbol) GROUP BY user_id, token_symbol
"""

STREAM_LEDGER_MIRROR = f"""
WITH {FEED_CTE}
SELECT tx_id, user_id, token_symbol, tx_type, amount, occurred_at, last_seq FROM merged
"""

STREAM_LATEST_PRICES = (
    f"WITH {QUOTES_CTE}, {latest_prices_cte('all_prices')} SELECT * FROM newest"
)

STREAM_SCHEDULED_REFRESH = f"""
WITH {QUOTES_CTE}, {HOLDINGS_CTE},
slots AS (
    SELECT user_id, unnest(generate_series({AS_OF} - INTERVAL 690 MINUTES, {AS_OF}, INTERVAL 30 MINUTES)) AS snapshot_at
    FROM (SELECT user_id FROM holdings UNION SELECT user_id FROM latest_values)
),
valued AS (
    SELECT snapshot_at, user_id, {sum_of_products("total_amount", "price_usd")} AS new_value
    FROM (SELECT * FROM slots JOIN holdings USING (user_id)) AS h
    ASOF LEFT JOIN all_prices AS p ON p.token_symbol = h.token_symbol AND fetched_at <= snapshot_at
    GROUP BY snapshot_at, user_id
),
states AS (
    SELECT snapshot_at, user_id, coalesce(new_value, total_value_usd) AS value, pct_gain_24h AS earlier_gain
    FROM slots LEFT JOIN valued USING (snapshot_at, user_id) LEFT JOIN latest_values USING (user_id)
)
SELECT snapshot_at, s.user_id, {rank("value", "snapshot_at")} AS rank, value AS total_value_usd,
       if(b.user_id IS NULL, earlier_gain, {percent_gain("value", "b.total_value_usd")}) AS pct_gain_24h
FROM states AS s
ASOF LEFT JOIN value_history AS b ON b.user_id = s.user_id AND calculated_at <= snapshot_at - INTERVAL 24 HOURS
"""

RUN_SERVICE_SCHEDULE = f"""
WITH {QUOTES_CTE}, {HOLDINGS_CTE},
quarters AS (SELECT unnest(generate_series({AS_OF} - INTERVAL 705 MINUTES, {AS_OF}, INTERVAL 15 MINUTES)) AS tick_at),
new_rows AS (
    SELECT i.*, f.uploaded_at
    FROM (WITH {IMPORT_CTE} FROM imported) AS i JOIN upload_files AS f ON f.upload_id = source_file_id
),
amounts AS (
    SELECT tick_at, user_id, token_symbol, total_amount AS amount, false AS is_new FROM quarters, holdings
    UNION ALL
    SELECT tick_at, user_id, token_symbol, signed_amount, true FROM quarters JOIN new_rows ON uploaded_at <= tick_at
),
stored_prices AS (
    SELECT tick_at, token_symbol, arg_max(p.price_usd, fetched_at) AS price_usd
    FROM quarters, (all_prices AS p LEFT JOIN token_prices AS old USING (token_symbol, fetched_at))
    WHERE old.price_usd IS NOT NULL
        OR (tick_at >= {AS_OF} - INTERVAL 11 HOURS AND fetched_at <= date_trunc('hour', tick_at))
    GROUP BY ALL
),
valued AS (
    SELECT tick_at, user_id, count(*) FILTER (is_new) AS n, {sum_of_products("amount", "price_usd")} AS new_value
    FROM amounts LEFT JOIN stored_prices USING (tick_at, token_symbol) GROUP BY tick_at, user_id
),
states AS (
    SELECT tick_at, user_id, n, coalesce(new_value, total_value_usd) AS value, pct_gain_24h AS earlier_gain
    FROM valued FULL JOIN (FROM quarters, latest_values) USING (tick_at, user_id)
)
SELECT tick_at, s.user_id, coalesce(n, 0) AS imported_rows, value AS total_value_usd,
       if(b.user_id IS NULL, earlier_gain, {percent_gain("value", "b.total_value_usd")}) AS pct_gain_24h,
       if(minute(tick_at) % 30 = 0, {rank("value", "tick_at")}, NULL) AS rank
FROM states AS s
ASOF LEFT JOIN value_history AS b ON b.user_id = s.user_id AND calculated_at <= tick_at - INTERVAL 24 HOURS
"""

STREAM_PORTFOLIO_VALUES = f"""
WITH {QUOTES_CTE}, {HOLDINGS_CTE}, {FEED_CTE}, {latest_prices_cte("all_prices")}
SELECT user_id, {sum_of_products("delta", "price_usd")} AS total_value_usd
FROM (
    SELECT user_id, token_symbol, delta FROM deltas UNION ALL SELECT user_id, token_symbol, total_amount FROM holdings
) LEFT JOIN newest USING (token_symbol) GROUP BY user_id
"""

STREAM_PRICED_INSERTS = f"""
WITH {QUOTES_CTE}
SELECT request_no, price_usd, fetched_at AS quoted_at, {product("amount", "price_usd")} AS value_usd
FROM (SELECT DISTINCT * FROM direct_inserts) AS r
LEFT JOIN quotes AS q
    ON q.token_symbol = r.token_symbol AND fetched_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at
QUALIFY row_number() OVER (PARTITION BY request_no ORDER BY fetched_at DESC) = 1
"""

STREAM_PRICE_ALERTS = f"""
WITH {QUOTES_CTE},
positive AS (
    SELECT token_symbol, fetched_at, arg_min(price_usd, payload_id) AS price_usd
    FROM offers WHERE price_usd > 0 GROUP BY token_symbol, fetched_at
)
SELECT *, lag(fetched_at) OVER in_order AS previous_at, lag(price_usd) OVER in_order AS previous_usd,
       if(price_usd > previous_usd, 'UP', 'DOWN') AS direction
FROM positive WINDOW in_order AS (PARTITION BY token_symbol ORDER BY fetched_at)
QUALIFY 10 * abs(price_usd - previous_usd) > previous_usd
"""

STREAM_TOKEN_FLOWS = f"""
WITH {FEED_CTE},
windows AS (
    SELECT to_timestamp((epoch_us(changed_at) // 900000000 - unnest(range(4))) * 900) AS window_start, new_row.*
    FROM feed WHERE op = 'INSERT' AND new_row.token_symbol IS NOT NULL
)
SELECT window_start, token_symbol, count(*) AS tx_count, sum(if(tx_type IN {INFLOW_TYPES}, amount, 0)) AS inflow,
       sum(if(tx_type IN {INFLOW_TYPES}, 0, amount)) AS outflow, inflow - outflow AS net_flow
FROM windows GROUP BY window_start, token_symbol
"""

STREAM_EDIT_SESSIONS = f"""
WITH {FEED_CTE},
paced AS (
    SELECT *,
           changed_at > lag(changed_at) OVER (PARTITION BY actor_id ORDER BY changed_at) + INTERVAL 30 MINUTES AS is_new
    FROM feed WHERE actor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY actor_id ORDER BY changed_at) AS session_no FROM paced
)
SELECT actor_id, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) FILTER (op = 'INSERT') AS inserts, count(*) FILTER (op = 'UPDATE') AS updates,
       count(*) FILTER (op = 'DELETE') AS deletes,
       count(*) FILTER (old_row.user_id != actor_id OR new_row.user_id != actor_id) AS foreign_changes
FROM numbered GROUP BY actor_id, session_no
"""
