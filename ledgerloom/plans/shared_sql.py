"""DuckDB SQL fragments shared by the reference queries.

DuckDB overflows when multiplying an amount by a price and divides decimals as doubles, so exact
results use fixed-point arithmetic on scaled 128-bit integers.
"""

AS_OF = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
PERIOD_START = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
TX_TYPES = (
    "('BUY', 'SELL', 'TRANSFER_IN', 'TRANSFER_OUT', 'AIRDROP', 'STAKE', 'UNSTAKE')"
)
INFLOW_TYPES = "('BUY', 'TRANSFER_IN', 'AIRDROP', 'UNSTAKE')"

_UNITS_PER_TOKEN = "1000000000000000000::HUGEINT"


def signed_amount(prefix: str = "") -> str:
    return f"if({prefix}tx_type IN {INFLOW_TYPES}, {prefix}amount, -{prefix}amount)"


def utc_day(timestamp: str) -> str:
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def midnight(day: str) -> str:
    return f"(({day})::TIMESTAMP AT TIME ZONE 'UTC')"


def product(amount: str, price: str, aggregate: str = "") -> str:
    """Build SQL for ``amount * price``, optionally aggregated, rounded half away from zero to 10 places."""
    a = _to_scaled_integer(amount, 18)
    p = _to_scaled_integer(price, 10)
    quotient = f"{aggregate}(({a} // {_UNITS_PER_TOKEN}) * {p} + (({a} % {_UNITS_PER_TOKEN}) * {p}) // {_UNITS_PER_TOKEN})"
    remainder = f"{aggregate}((({a} % {_UNITS_PER_TOKEN}) * {p}) % {_UNITS_PER_TOKEN})"
    with_carry = f"{{'whole': {quotient} + {remainder} // {_UNITS_PER_TOKEN}, 'rest': {remainder} % {_UNITS_PER_TOKEN}}}"
    should_round_away = f"2 * abs(x.rest) + (sign(x.whole) * sign(x.rest) >= 0)::INT > {_UNITS_PER_TOKEN}"
    rounded = f"list_transform([{with_carry}], lambda x: x.whole + if({should_round_away}, sign(x.rest), 0))[1]"
    return f"({rounded}::DECIMAL(38,0) * 0.0000000001)::DECIMAL(38,10)"


def sum_of_products(amount: str, price: str) -> str:
    return f"coalesce({product(amount, price, 'sum')}, 0)"


def percent_gain(new: str, old: str) -> str:
    """Build SQL for the percentage change, rounded half away from zero to 6 places; null unless ``old`` is positive."""
    base = _to_scaled_integer(old, 10)
    change = f"({_to_scaled_integer(new, 10)} - {base})"
    scaled_pct = (
        f"sign({change}) * ((abs({change}) * 200000000 + {base}) // (2 * {base}))"
    )
    return f"CASE WHEN {old} > 0 THEN (({scaled_pct})::DECIMAL(38,0) * 0.000001)::DECIMAL(38,10) END"


def rank(value: str = "total_value_usd", per: str = "") -> str:
    return f"(dense_rank() OVER ({per and f'PARTITION BY {per}'} ORDER BY {value} DESC))::INT"


def latest_prices_cte(prices_table: str = "token_prices") -> str:
    return f"""newest AS (
    SELECT token_symbol, price_usd, source, fetched_at FROM {prices_table}
    QUALIFY row_number() OVER (PARTITION BY token_symbol ORDER BY fetched_at DESC) = 1
)"""


def _to_scaled_integer(value: str, scale: int) -> str:
    return f"replace(({value})::DECIMAL(38,{scale})::VARCHAR, '.', '')::HUGEINT"


MOVEMENTS_CTE = f"""moves AS (
    SELECT *, {signed_amount()} AS signed_amount, tx_type IN {INFLOW_TYPES} AS is_inflow
    FROM ledger WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL
)"""

HOLDINGS_CTE = f"""{MOVEMENTS_CTE},
holdings AS (
    SELECT user_id, token_symbol, sum(signed_amount) AS total_amount, max(created_at) AS updated_at
    FROM moves GROUP BY ALL
)"""

LATEST_PRICES_CTE = latest_prices_cte()

FEED_CTE = f"""feed AS (SELECT DISTINCT * FROM ledger_changes),
deltas AS (
    SELECT * FROM (
        SELECT seq, changed_at, old_row.user_id, old_row.token_symbol, -{signed_amount("old_row.")} AS delta,
               new_row.user_id IS DISTINCT FROM old_row.user_id
                   OR new_row.token_symbol IS DISTINCT FROM old_row.token_symbol AS is_removal
        FROM feed
        UNION ALL
        SELECT seq, changed_at, new_row.user_id, new_row.token_symbol, {signed_amount("new_row.")}, false FROM feed
    ) WHERE user_id IS NOT NULL AND token_symbol IS NOT NULL
),
merged AS (
    SELECT *, NULL::BIGINT AS last_seq FROM ledger WHERE tx_id NOT IN (SELECT tx_id FROM feed)
    UNION ALL BY NAME
    SELECT tx_id, new_row.*, seq AS last_seq FROM feed
    WHERE new_row IS NOT NULL AND seq IN (SELECT max(seq) FROM feed GROUP BY tx_id)
)"""

QUOTES_CTE = """answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type FROM price_payloads
),
entries AS (
    SELECT payload_id, fetched_at, source, e.key AS feed_id,
           CASE WHEN e.type = 'OBJECT' AND json_type(e.value, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(e.value ->> '$.usd' AS DECIMAL(38,10)) END AS price_usd
    FROM answers, json_each(if(body_type = 'OBJECT' AND http_status BETWEEN 200 AND 299, body, '{}')) AS e
),
offers AS (
    SELECT symbol AS token_symbol, price_usd, source, fetched_at, payload_id
    FROM entries JOIN tokens USING (feed_id) WHERE is_active AND price_usd IS NOT NULL
),
quotes AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY token_symbol, fetched_at ORDER BY payload_id) = 1
),
all_prices AS (
    SELECT token_symbol, fetched_at, price_usd, source FROM token_prices
    UNION ALL
    SELECT token_symbol, fetched_at, price_usd, source
    FROM quotes ANTI JOIN token_prices USING (token_symbol, fetched_at)
)"""

CLOSES_CTE = f"""closes AS (
    SELECT d.token_symbol, day, price_usd AS close_usd,
           price_usd::DOUBLE / lag(price_usd::DOUBLE) OVER (PARTITION BY d.token_symbol ORDER BY day) AS growth
    FROM (
        SELECT token_symbol, unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT token_symbol FROM token_prices)
    ) AS d
    ASOF JOIN (SELECT * FROM token_prices WHERE price_usd > 0) AS p
        ON p.token_symbol = d.token_symbol AND p.fetched_at < {midnight("day + 1")}
)"""

REFRESHED_CTE = f"""valued AS (
    SELECT user_id, {sum_of_products("total_amount", "price_usd")} AS new_value
    FROM holdings LEFT JOIN newest USING (token_symbol) GROUP BY user_id
),
baselines AS (
    SELECT user_id, arg_max(total_value_usd, calculated_at) AS baseline FROM value_history
    WHERE calculated_at <= {AS_OF} - INTERVAL 24 HOURS GROUP BY user_id
),
upserted AS (
    SELECT user_id, coalesce(new_value, total_value_usd) AS total_value_usd, pct_gain_24h AS earlier_gain,
           if(new_value IS NULL, calculated_at, {AS_OF}) AS calculated_at
    FROM valued FULL JOIN latest_values USING (user_id)
),
refreshed AS (
    SELECT user_id, total_value_usd,
           if(baseline IS NULL, earlier_gain, {percent_gain("total_value_usd", "baseline")}) AS pct_gain_24h, calculated_at
    FROM upserted LEFT JOIN baselines USING (user_id)
)"""
