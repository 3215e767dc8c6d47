"""DuckDB SQL reference queries for ``community``."""

from ledgerloom.plans.shared_sql import (
    HOLDINGS_CTE,
    LATEST_PRICES_CTE,
    product,
    sum_of_products,
    utc_day,
)

TOKEN_EXPOSURE = f"""
WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE},
totals AS (
    SELECT token_symbol, count(*) FILTER (total_amount > 0) AS holders,
           count(*) FILTER (total_amount < 0) AS overdrawn, sum(total_amount) AS net_amount
    FROM holdings GROUP BY token_symbol
),
numbered AS (
    SELECT token_symbol, total_amount::DOUBLE AS amount, count(*) OVER (PARTITION BY token_symbol) AS n,
           row_number() OVER (PARTITION BY token_symbol ORDER BY total_amount) AS place
    FROM holdings WHERE total_amount > 0
),
inequality AS (
    SELECT token_symbol, sum((2 * place - n - 1) * amount) / sum(n * amount) AS gini FROM numbered GROUP BY token_symbol
)
SELECT totals.*, {product("net_amount", "price_usd")} AS net_value_usd, gini
FROM totals LEFT JOIN newest USING (token_symbol) LEFT JOIN inequality USING (token_symbol)
"""

TOP_HOLDERS = f"""
WITH {HOLDINGS_CTE}
SELECT token_symbol,
       (row_number() OVER (PARTITION BY token_symbol ORDER BY total_amount DESC, user_id))::INT AS holder_no,
       user_id, total_amount, total_amount::DOUBLE / sum(total_amount) OVER (PARTITION BY token_symbol) AS share
FROM holdings WHERE total_amount > 0 QUALIFY holder_no <= 10
"""

TOKEN_BASKETS = f"""
WITH RECURSIVE {HOLDINGS_CTE},
singles AS (
    SELECT token_symbol, list(user_id) AS holders,
           (SELECT count(DISTINCT user_id) FROM holdings WHERE total_amount > 0) AS n
    FROM holdings WHERE total_amount > 0 GROUP BY token_symbol
),
grown AS (
    SELECT [token_symbol] AS symbols, holders, n, len(holders) / n AS chance FROM singles
    UNION ALL
    SELECT * FROM (
        SELECT list_append(symbols, token_symbol), list_intersect(g.holders, s.holders) AS holders, g.n,
               chance * len(s.holders) / g.n
        FROM grown AS g JOIN singles AS s ON token_symbol > symbols[-1]
    ) WHERE len(holders) >= 3 AND 50 * len(holders) >= n
)
SELECT symbols, len(holders) AS holder_count, len(holders) / n / chance AS lift FROM grown WHERE len(symbols) > 1
"""

VOLUME_ROLLUP = f"""
WITH priced AS (
    SELECT l.*, price_usd, date_trunc('month', {utc_day("occurred_at")})::DATE AS month
    FROM ledger AS l
    ASOF LEFT JOIN token_prices AS p ON p.token_symbol = l.token_symbol AND fetched_at <= occurred_at
    WHERE l.token_symbol IS NOT NULL
)
SELECT (3 - grouping(month) - grouping(token_symbol) - grouping(tx_type))::INT AS level, month, token_symbol, tx_type,
       count(*) AS tx_count, count(DISTINCT user_id) AS user_count, count(*) - count(price_usd) AS unpriced_count,
       {sum_of_products("amount", "price_usd")} AS volume_usd
FROM priced GROUP BY ROLLUP (month, token_symbol, tx_type) HAVING count(*) > 0
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT user_id, date_trunc('week', {utc_day("created_at")})::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM app_users WHERE created_at IS NOT NULL
)
SELECT cohort_week, (({utc_day("created_at")} - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM members JOIN ledger USING (user_id) WHERE {utc_day("created_at")} >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
"""
