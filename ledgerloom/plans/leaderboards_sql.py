"""DuckDB SQL reference queries for ``leaderboards``."""

from ledgerloom.plans.shared_sql import (
    AS_OF,
    HOLDINGS_CTE,
    MOVEMENTS_CTE,
    PERIOD_START,
    QUOTES_CTE,
    REFRESHED_CTE,
    percent_gain,
    latest_prices_cte,
    rank,
    sum_of_products,
)


def _daily_values_cte(start_expr: str) -> str:
    return f"""{MOVEMENTS_CTE},
ticks AS (SELECT unnest(generate_series({start_expr}, {AS_OF}, INTERVAL 24 HOURS)) AS tick_at),
held AS (
    SELECT tick_at, user_id, token_symbol, sum(signed_amount) AS amount
    FROM moves JOIN ticks ON coalesce(created_at, occurred_at) <= tick_at GROUP BY ALL
),
grid AS (
    SELECT tick_at, token_symbol, arg_max(price_usd, fetched_at) AS price_usd
    FROM token_prices JOIN ticks ON fetched_at <= tick_at GROUP BY ALL
),
totals AS (
    SELECT tick_at, user_id, {sum_of_products("amount", "price_usd")} AS total_value_usd
    FROM held LEFT JOIN grid USING (tick_at, token_symbol) GROUP BY tick_at, user_id
),
compared AS (SELECT *, lag(total_value_usd) OVER (PARTITION BY user_id ORDER BY tick_at) AS baseline_usd FROM totals),
series AS (
    SELECT *, {percent_gain("total_value_usd", "baseline_usd")} AS pct_gain_24h, {rank(per="tick_at")} AS rank FROM compared
)"""


LEADERBOARD_AS_OF = f"""
WITH {_daily_values_cte(f"{AS_OF} - INTERVAL 24 HOURS")}
SELECT user_id, rank, total_value_usd, baseline_usd, pct_gain_24h FROM series WHERE tick_at = {AS_OF}
"""

BACKFILL_SNAPSHOT_SERIES = f"""
WITH {_daily_values_cte(f"{PERIOD_START} + INTERVAL 24 HOURS")}
SELECT tick_at, user_id, total_value_usd, pct_gain_24h, rank FROM series
"""

SNAPSHOT_LEADERBOARD = f"""
SELECT {AS_OF} AS snapshot_at, user_id, {rank()} AS rank, total_value_usd, pct_gain_24h FROM latest_values
"""

RUN_REFRESH_CYCLE = f"""
WITH {QUOTES_CTE}, {HOLDINGS_CTE}, {latest_prices_cte("all_prices")}, {REFRESHED_CTE}
SELECT user_id, {rank()} AS rank, total_value_usd, pct_gain_24h, {AS_OF} AS snapshot_at FROM refreshed
"""

RANK_MOVERS = f"""
WITH present AS (SELECT user_id, {rank()} AS rank_now FROM latest_values),
earlier AS (
    SELECT user_id, {rank("arg_max(total_value_usd, calculated_at)")} AS rank_before
    FROM value_history WHERE calculated_at <= TIMESTAMPTZ '2025-03-25 00:00:00+00' GROUP BY user_id
)
SELECT user_id, rank_now, rank_before, rank_before - rank_now AS places_gained,
       CASE WHEN rank_before IS NULL THEN 'NEW' WHEN rank_now IS NULL THEN 'GONE' WHEN places_gained > 0 THEN 'UP'
            WHEN places_gained < 0 THEN 'DOWN' ELSE 'SAME' END AS movement
FROM present FULL JOIN earlier USING (user_id)
"""

RANK_GAPS = f"""
SELECT user_id, {rank()} AS rank, total_value_usd,
       rank() OVER (ORDER BY total_value_usd DESC) - 1 AS users_ahead, next_usd - total_value_usd AS gap_usd
FROM latest_values
ASOF LEFT JOIN (SELECT DISTINCT total_value_usd AS next_usd FROM latest_values) ON total_value_usd < next_usd
"""

TOP_RANK_STREAKS = f"""
WITH runs AS (
    SELECT calculated_at AS run_at, row_number() OVER (ORDER BY calculated_at) AS run_no
    FROM value_history GROUP BY calculated_at
),
boards AS (
    SELECT run_at, run_no, user_id, {rank("arg_max(total_value_usd, calculated_at)", "run_at")} AS rank
    FROM runs JOIN value_history ON calculated_at <= run_at GROUP BY run_at, run_no, user_id
),
leaders AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY user_id ORDER BY run_no) AS streak FROM boards WHERE rank <= 10
)
SELECT user_id, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS run_count,
       min(rank) AS best_rank, max(run_at) = (SELECT max(run_at) FROM runs) AS is_current
FROM leaders GROUP BY user_id, streak
"""

TOP_GAINERS = f"""
SELECT user_id, {rank("pct_gain_24h")} AS gain_rank, value_rank, pct_gain_24h, total_value_usd
FROM (SELECT *, {rank()} AS value_rank FROM latest_values)
WHERE pct_gain_24h IS NOT NULL QUALIFY gain_rank <= 100
"""
