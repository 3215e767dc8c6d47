"""DuckDB SQL reference queries for ``investing``."""

from ledgerloom.plans.shared_sql import (
    AS_OF,
    CLOSES_CTE,
    HOLDINGS_CTE,
    MOVEMENTS_CTE,
    LATEST_PRICES_CTE,
    PERIOD_START,
    sum_of_products,
)

_MONTH_START = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

VALUE_CHANGE_ATTRIBUTION = f"""
WITH {MOVEMENTS_CTE},
bounds AS (
    SELECT token_symbol, arg_max(price_usd, fetched_at) FILTER (fetched_at <= {_MONTH_START}) AS start_price,
           arg_max(price_usd, fetched_at) FILTER (fetched_at <= {AS_OF}) AS end_price
    FROM token_prices GROUP BY token_symbol
),
sums AS (
    SELECT user_id, {sum_of_products("start_amount", "start_price")} AS start_value_usd,
           {sum_of_products("start_amount", "end_price")} AS revalued,
           {sum_of_products("signed_amount", "end_price")} AS end_value_usd
    FROM (SELECT *, if(occurred_at <= {_MONTH_START}, signed_amount, 0) AS start_amount FROM moves)
    LEFT JOIN bounds USING (token_symbol) WHERE occurred_at <= {AS_OF} GROUP BY user_id
)
SELECT user_id, start_value_usd, revalued - start_value_usd AS price_effect_usd,
       end_value_usd - revalued AS flow_effect_usd, end_value_usd
FROM sums
"""

TIME_WEIGHTED_RETURNS = f"""
WITH {MOVEMENTS_CTE},
days AS (SELECT unnest(range({PERIOD_START}, {AS_OF}, INTERVAL 24 HOURS)) AS opens_at),
day_prices AS (
    SELECT opens_at, token_symbol, arg_max(price_usd, fetched_at) FILTER (fetched_at <= opens_at) AS opening,
           arg_max(price_usd, fetched_at) AS closing
    FROM token_prices JOIN days ON fetched_at <= opens_at + INTERVAL 24 HOURS WHERE price_usd > 0 GROUP BY ALL
),
baskets AS (
    SELECT opens_at, user_id, token_symbol, sum(signed_amount)::DOUBLE AS amount
    FROM moves JOIN days ON occurred_at <= opens_at GROUP BY ALL HAVING sum(signed_amount) > 0
),
factors AS (
    SELECT user_id, sum(amount * closing) / sum(amount * opening) AS factor
    FROM baskets JOIN day_prices USING (opens_at, token_symbol) WHERE opening IS NOT NULL GROUP BY user_id, opens_at
)
SELECT user_id, count(*)::INT AS days_invested, product(factor) AS growth FROM factors GROUP BY user_id
"""

MAX_DRAWDOWNS = """
WITH peaks AS (
    SELECT *, max(total_value_usd) OVER (PARTITION BY user_id ORDER BY calculated_at) AS peak_usd FROM value_history
)
SELECT user_id, (peak_usd - total_value_usd)::DOUBLE / peak_usd::DOUBLE AS max_drawdown,
       min(calculated_at) OVER (PARTITION BY user_id, peak_usd) AS peak_at, peak_usd,
       calculated_at AS trough_at, total_value_usd AS trough_usd
FROM peaks WHERE peak_usd > 0
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max_drawdown DESC, calculated_at) = 1
"""

PORTFOLIO_CONCENTRATION = f"""
WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE},
weights AS (
    SELECT user_id, token_symbol, total_amount::DOUBLE * price_usd AS worth,
           worth / sum(worth) OVER (PARTITION BY user_id) AS weight
    FROM holdings JOIN newest USING (token_symbol) WHERE total_amount > 0 AND price_usd > 0
)
SELECT user_id, count(*) AS position_count, first(token_symbol ORDER BY worth DESC, token_symbol) AS top_token,
       max(weight) AS top_weight, sum(weight * weight) AS concentration
FROM weights GROUP BY user_id
"""

STALE_PRICE_EXPOSURE = f"""
WITH {HOLDINGS_CTE}, {LATEST_PRICES_CTE}
SELECT user_id, count(*) FILTER (NOT is_stale) AS fresh_count, count(*) FILTER (is_stale) AS stale_count,
       count(*) FILTER (is_stale IS NULL) AS unpriced_count,
       {sum_of_products("if(is_stale, 0, total_amount)", "price_usd")} AS fresh_value_usd,
       {sum_of_products("if(is_stale, total_amount, 0)", "price_usd")} AS stale_value_usd,
       min(fetched_at) AS oldest_price_at
FROM holdings
LEFT JOIN (SELECT *, fetched_at < {AS_OF} - INTERVAL 24 HOURS AS is_stale FROM newest) USING (token_symbol)
WHERE total_amount != 0 GROUP BY user_id HAVING stale_count + unpriced_count > 0
"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH {HOLDINGS_CTE}, {CLOSES_CTE},
exposures AS (
    SELECT user_id, token_symbol, total_amount::DOUBLE * close_usd AS exposure,
           DATE '2025-03-31' - unnest(range(60))::INT AS day
    FROM holdings JOIN closes AS c USING (token_symbol) WHERE total_amount != 0 AND c.day = DATE '2025-03-31'
),
losses AS (
    SELECT user_id, -sum(exposure * coalesce(growth - 1, 0)) AS loss
    FROM exposures LEFT JOIN closes USING (token_symbol, day) GROUP BY user_id, day
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loss DESC) <= 3
)
SELECT user_id, min(loss) AS value_at_risk_usd, avg(loss) AS expected_shortfall_usd FROM losses GROUP BY user_id
"""
