"""DuckDB reference SQL for the queries in ``portfolios``."""

from ledgerloom.plans.shared_sql import (
    AS_OF,
    HOLDINGS_CTE,
    LATEST_PRICES_CTE,
    REFRESHED_CTE,
    percent_gain,
    product,
    utc_day,
)

_POSITIONS_CTE = f"""{HOLDINGS_CTE}, {LATEST_PRICES_CTE},
positions AS (
    SELECT user_id, token_symbol, total_amount, price_usd, {product("total_amount", "price_usd")} AS value_usd
    FROM holdings LEFT JOIN newest USING (token_symbol)
)"""

_DOCUMENTS_CTE = f"""{_POSITIONS_CTE},
bodies AS (
    SELECT user_id, count(*) AS position_count,
           string_agg(chr(10) || '"' || replace(token_symbol, '"', '""') || '","' || total_amount || '",'
                      || coalesce('"' || value_usd || '"', ''), '' ORDER BY token_symbol) AS csv_lines,
           string_agg(json_object('token_symbol', token_symbol, 'total_amount', total_amount::VARCHAR,
                                  'value_usd', value_usd::VARCHAR), ',' ORDER BY token_symbol) AS json_objects
    FROM positions GROUP BY user_id
)"""
_CSV_DOCUMENT = """concat('"token_symbol","total_amount","value_usd"', csv_lines)"""
_JSON_DOCUMENT = "concat('[', json_objects, ']')"

COMPUTE_HOLDINGS = f"WITH {HOLDINGS_CTE} SELECT * FROM holdings"

VALUE_POSITIONS = f"WITH {_POSITIONS_CTE} SELECT * FROM positions"

PORTFOLIO_VALUES = f"""
WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE}, {REFRESHED_CTE}
SELECT user_id, new_value AS total_value_usd FROM valued
"""

BASELINE_VALUES = f"""
SELECT user_id, calculated_at AS baseline_at, total_value_usd AS baseline_usd
FROM value_history WHERE calculated_at <= {AS_OF} - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY calculated_at DESC) = 1
"""

REFRESH_PORTFOLIO_VALUES = (
    f"WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE}, {REFRESHED_CTE} SELECT * FROM refreshed"
)

APPEND_VALUE_HISTORY = f"""
WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE}, {REFRESHED_CTE}
SELECT user_id, total_value_usd, calculated_at FROM value_history WHERE calculated_at != {AS_OF}
UNION ALL
SELECT user_id, new_value, {AS_OF} FROM valued
"""

GAIN_HISTORY = f"""
SELECT v.user_id, v.calculated_at, b.calculated_at AS baseline_at, b.total_value_usd AS baseline_usd,
       v.total_value_usd - b.total_value_usd AS change_usd,
       {percent_gain("v.total_value_usd", "b.total_value_usd")} AS pct_gain_24h
FROM value_history AS v
ASOF LEFT JOIN value_history AS b
    ON b.user_id = v.user_id AND b.calculated_at <= v.calculated_at - INTERVAL 24 HOURS
"""

COMPACT_VALUE_HISTORY = f"""
SELECT user_id, calculated_at, total_value_usd
FROM (SELECT *, calculated_at > {AS_OF} - INTERVAL 24 HOURS AS is_recent FROM value_history)
QUALIFY is_recent OR row_number() OVER (
    PARTITION BY user_id, is_recent, date_trunc('week', {utc_day("calculated_at")}) ORDER BY calculated_at DESC
) = 1
"""

EXPORT_HOLDINGS_CSV = f"""
WITH {_DOCUMENTS_CTE}
SELECT user_id, coalesce(position_count, 0) AS position_count, {_CSV_DOCUMENT} AS document
FROM app_users LEFT JOIN bodies USING (user_id)
"""

EXPORT_HOLDINGS_JSON = f"""
WITH {_DOCUMENTS_CTE}
SELECT user_id, coalesce(position_count, 0) AS position_count, {_JSON_DOCUMENT} AS document
FROM app_users LEFT JOIN bodies USING (user_id)
"""

PENDING_EXPORTS = """
SELECT request_id, (row_number() OVER (ORDER BY created_at NULLS LAST, request_id))::INT AS queue_position,
       user_id, export_format, created_at
FROM export_requests WHERE status = 'PENDING' QUALIFY queue_position <= 10
"""

FULFIL_EXPORT_REQUESTS = f"""
WITH {_DOCUMENTS_CTE}
SELECT request_id, user_id, export_format, if(r.status = 'PENDING', 'READY', r.status) AS status,
       CASE WHEN r.status != 'PENDING' THEN NULL
            WHEN export_format = 'CSV' THEN 'data:text/csv;base64,' || base64(encode({_CSV_DOCUMENT}))
            ELSE 'data:application/json;base64,' || base64(encode({_JSON_DOCUMENT})) END AS result_url,
       if(r.status = 'PENDING', {AS_OF}, completed_at) AS completed_at
FROM export_requests AS r LEFT JOIN bodies USING (user_id)
"""
