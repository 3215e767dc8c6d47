"""DuckDB reference SQL for the queries in ``pricing``."""

from ledgerloom.plans.shared_sql import LATEST_PRICES_CTE, QUOTES_CTE

PRICE_REQUEST_IDS = """
SELECT string_agg(feed_id, ',' ORDER BY feed_id) AS ids, count(*) AS id_count
FROM (SELECT DISTINCT feed_id FROM tokens WHERE is_active AND feed_id IS NOT NULL)
HAVING count(*) > 0
"""

PARSE_PRICE_QUOTES = f"""
WITH {QUOTES_CTE}
SELECT payload_id, feed_id, fetched_at, symbol AS token_symbol, price_usd,
       CASE WHEN symbol IS NULL THEN 'UNKNOWN_ID' WHEN NOT is_active THEN 'INACTIVE'
            WHEN price_usd IS NULL THEN 'NO_PRICE' ELSE 'OK' END AS verdict
FROM entries LEFT JOIN tokens USING (feed_id)
"""

REFUSED_PRICE_PAYLOADS = f"""
WITH {QUOTES_CTE}
SELECT payload_id, fetched_at, source, http_status,
       CASE WHEN http_status IS NULL THEN 'NO_ANSWER' WHEN http_status NOT BETWEEN 200 AND 299 THEN 'BAD_STATUS'
            WHEN body_type IS NULL THEN 'NOT_JSON' WHEN body_type != 'OBJECT' THEN 'NOT_AN_OBJECT' END AS reason
FROM answers WHERE reason IS NOT NULL
"""

CONFLICTING_QUOTES = f"""
WITH {QUOTES_CTE}
SELECT token_symbol, fetched_at, kept.price_usd AS kept_usd,
       min(given.price_usd) AS lowest_usd, max(given.price_usd) AS highest_usd
FROM (FROM token_prices UNION ALL BY NAME FROM offers) AS given JOIN all_prices AS kept USING (token_symbol, fetched_at)
GROUP BY ALL HAVING count(DISTINCT given.price_usd) > 1
"""

INGEST_PRICE_PAYLOADS = f"WITH {QUOTES_CTE} SELECT * FROM all_prices"

LATEST_PRICES = (
    f"WITH {LATEST_PRICES_CTE} SELECT token_symbol, price_usd, fetched_at FROM newest"
)
