"""DuckDB SQL reference queries for ``markets``."""

from ledgerloom.plans.shared_sql import AS_OF, CLOSES_CTE, PERIOD_START, utc_day

DAILY_PRICE_CANDLES = f"""
SELECT token_symbol, {utc_day("fetched_at")} AS day, arg_min(price_usd, fetched_at) AS open_usd,
       max(price_usd) AS high_usd, min(price_usd) AS low_usd, arg_max(price_usd, fetched_at) AS close_usd,
       count(*) AS quote_count
FROM token_prices WHERE price_usd > 0 GROUP BY ALL
"""

HOURLY_PRICE_GRID = f"""
WITH hours AS (
    SELECT token_symbol, unnest(generate_series({PERIOD_START}, {AS_OF}, INTERVAL 1 HOUR)) AS hour_at
    FROM (SELECT DISTINCT token_symbol FROM token_prices)
)
SELECT h.token_symbol, hour_at, price_usd, fetched_at, fetched_at <= hour_at - INTERVAL 1 HOUR AS is_carried
FROM hours AS h ASOF JOIN token_prices AS p ON p.token_symbol = h.token_symbol AND fetched_at <= hour_at
"""

PRICE_FEED_GAPS = f"""
WITH hours AS (
    SELECT symbol, unnest(range({PERIOD_START}, {AS_OF} - INTERVAL 12 HOURS, INTERVAL 1 HOUR)) AS hour_at
    FROM tokens WHERE is_active AND feed_id IS NOT NULL
),
missed AS (
    SELECT symbol, hour_at, epoch(hour_at) - 3600 * row_number() OVER (PARTITION BY symbol ORDER BY hour_at) AS gap
    FROM hours
    ANTI JOIN token_prices ON token_symbol = symbol AND epoch_us(fetched_at) // 3600000000 = epoch(hour_at) / 3600
)
SELECT symbol AS token_symbol, min(hour_at) AS gap_start, max(hour_at) + INTERVAL 1 HOUR AS gap_end,
       count(*)::INT AS missed_hours
FROM missed GROUP BY symbol, gap
"""

PRICE_SPIKES = """
WITH levels AS (
    SELECT token_symbol, fetched_at, list_sort(list(price_usd) OVER last_five) AS recent
    FROM token_prices WHERE price_usd > 0
    WINDOW last_five AS (PARTITION BY token_symbol ORDER BY fetched_at ROWS 4 PRECEDING)
)
SELECT p.token_symbol, p.fetched_at, price_usd, if(len(recent) = 5, recent[3], NULL) AS reference_usd,
       CASE WHEN price_usd <= 0 THEN 'NOT_POSITIVE' WHEN price_usd > 2 * reference_usd THEN 'HIGH'
            WHEN 2 * price_usd < reference_usd THEN 'LOW' END AS reason
FROM token_prices AS p
ASOF LEFT JOIN levels AS l ON l.token_symbol = p.token_symbol AND l.fetched_at < p.fetched_at
WHERE reason IS NOT NULL
"""

ROLLING_VOLATILITY = f"""
WITH {CLOSES_CTE}
SELECT token_symbol, day, close_usd, avg(close_usd::DOUBLE) OVER recent AS average_usd,
       (count(growth) OVER recent)::INT AS return_count, stddev_samp(ln(growth)) OVER recent * sqrt(365) AS volatility
FROM closes WINDOW recent AS (PARTITION BY token_symbol ORDER BY day ROWS 29 PRECEDING)
"""

TOKEN_CORRELATIONS = f"""
WITH {CLOSES_CTE}
SELECT a.token_symbol AS token_a, b.token_symbol AS token_b, count(*)::INT AS day_count,
       CASE WHEN count(DISTINCT a.growth) > 1 AND count(DISTINCT b.growth) > 1
            THEN corr(ln(a.growth), ln(b.growth)) END AS correlation
FROM closes AS a JOIN closes AS b ON a.day = b.day AND a.token_symbol < b.token_symbol
WHERE a.growth IS NOT NULL AND b.growth IS NOT NULL
GROUP BY token_a, token_b HAVING count(*) >= 10
"""
