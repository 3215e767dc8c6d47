"""DuckDB SQL reference implementations of the queries in ``accounting``."""

from ledgerloom.plans.shared_sql import (
    MOVEMENTS_CTE,
    LATEST_PRICES_CTE,
    midnight,
    product,
    sum_of_products,
)

_ORDERED_WINDOW = (
    "in_order AS (PARTITION BY user_id, token_symbol ORDER BY occurred_at, tx_id)"
)

_BALANCES_CTE = f"""{MOVEMENTS_CTE},
balances AS (SELECT *, sum(signed_amount) OVER in_order AS balance FROM moves WINDOW {_ORDERED_WINDOW})"""

_MONTHS_CTE = f"""months AS (
    SELECT month, {midnight("month")} AS starts_at, {midnight("month + INTERVAL 1 MONTH")} AS ends_at
    FROM unnest([DATE '2025-01-01', DATE '2025-02-01', DATE '2025-03-01']) AS t(month)
)"""

_LOTS_CTE = f"""{_BALANCES_CTE},
priced AS (
    SELECT b.*, coalesce(price_usd, 0) AS price
    FROM balances AS b
    ASOF LEFT JOIN token_prices AS p ON p.token_symbol = b.token_symbol AND fetched_at <= occurred_at
),
cumulated AS (
    SELECT *, sum(if(is_inflow, amount, 0)) OVER in_order AS acquired,
           sum(if(is_inflow, 0, amount)) OVER in_order + least(0, min(balance) OVER in_order) AS used
    FROM priced WINDOW {_ORDERED_WINDOW}
),
stock AS (
    SELECT *, lag(used, 1, 0) OVER in_order AS used_before,
           max(used) OVER (PARTITION BY user_id, token_symbol) AS used_in_all
    FROM cumulated WINDOW {_ORDERED_WINDOW}
)"""

_MATCHES_CTE = """matches AS (
    SELECT o.tx_id AS out_tx_id, i.tx_id AS in_tx_id, o.user_id AS from_user_id, i.user_id AS to_user_id,
           token_symbol, amount, o.occurred_at AS sent_at, i.occurred_at AS arrived_at
    FROM ledger AS o JOIN ledger AS i USING (token_symbol, amount)
    WHERE o.tx_type = 'TRANSFER_OUT' AND i.tx_type = 'TRANSFER_IN' AND o.user_id != i.user_id
      AND i.occurred_at BETWEEN o.occurred_at AND o.occurred_at + INTERVAL 30 MINUTES
    QUALIFY count(*) OVER (PARTITION BY o.tx_id) = 1 AND count(*) OVER (PARTITION BY i.tx_id) = 1
)"""

RUNNING_BALANCES = f"""
WITH {_BALANCES_CTE}
SELECT tx_id, user_id, token_symbol, occurred_at, signed_amount, balance FROM balances
"""

OVERDRAFT_EPISODES = f"""
WITH {_BALANCES_CTE},
steps AS (
    SELECT *, count(*) FILTER (balance >= 0) OVER in_order AS episode, lead(occurred_at) OVER in_order AS next_at
    FROM balances WINDOW {_ORDERED_WINDOW}
)
SELECT first(tx_id ORDER BY occurred_at, tx_id) AS first_tx_id, user_id, token_symbol,
       min(occurred_at) AS started_at, last(next_at ORDER BY occurred_at, tx_id) AS ended_at,
       count(*) AS tx_count, min(balance) AS lowest_balance
FROM steps WHERE balance < 0 GROUP BY user_id, token_symbol, episode
"""

MONTHLY_STATEMENTS = f"""
WITH {MOVEMENTS_CTE}, {_MONTHS_CTE},
statements AS (
    SELECT user_id, token_symbol, month, ends_at,
           sum(if(occurred_at < starts_at, signed_amount, 0)) AS opening,
           sum(if(occurred_at >= starts_at AND is_inflow, amount, 0)) AS inflow,
           sum(if(occurred_at >= starts_at AND NOT is_inflow, amount, 0)) AS outflow,
           sum(signed_amount) AS closing, count(*) FILTER (occurred_at >= starts_at) AS tx_count
    FROM moves JOIN months ON occurred_at < ends_at GROUP BY user_id, token_symbol, month, ends_at
),
closing_prices AS (
    SELECT month, token_symbol, arg_max(price_usd, fetched_at) AS price_usd
    FROM token_prices JOIN months ON fetched_at < ends_at GROUP BY ALL
)
SELECT s.* EXCLUDE (ends_at), {product("closing", "price_usd")} AS closing_value_usd
FROM statements AS s LEFT JOIN closing_prices USING (month, token_symbol)
"""

LATE_ENTRY_RESTATEMENTS = f"""
WITH {MOVEMENTS_CTE}, {_MONTHS_CTE}
SELECT ends_at AS cutoff_at, user_id, token_symbol,
       sum(if(created_at >= ends_at, 0, signed_amount)) AS reported_amount, sum(signed_amount) AS restated_amount,
       count(*) FILTER (created_at >= ends_at) AS late_rows
FROM moves JOIN months ON occurred_at < ends_at GROUP BY ends_at, user_id, token_symbol HAVING late_rows > 0
"""

STAKED_BALANCES = f"""
WITH {MOVEMENTS_CTE}, {LATEST_PRICES_CTE},
staked AS (
    SELECT user_id, token_symbol, -sum(signed_amount) FILTER (tx_type IN ('STAKE', 'UNSTAKE')) AS staked_amount,
           sum(signed_amount) AS liquid_amount
    FROM moves GROUP BY ALL HAVING staked_amount IS NOT NULL
)
SELECT staked.*, {product("staked_amount", "price_usd")} AS staked_value_usd
FROM staked LEFT JOIN newest USING (token_symbol)
"""

SUSPECTED_DOUBLE_IMPORTS = f"""
WITH {MOVEMENTS_CTE}
SELECT tx_id, first_value(tx_id) OVER alike AS original_tx_id, user_id, token_symbol, source_file_id,
       signed_amount AS excess_amount
FROM moves WHERE external_tx_id IS NULL AND source_file_id IS NOT NULL
WINDOW alike AS (
    PARTITION BY user_id, token_symbol, tx_type, amount, occurred_at ORDER BY created_at NULLS LAST, tx_id
)
QUALIFY source_file_id != first_value(source_file_id) OVER alike
"""

PRICE_TRANSACTIONS = f"""
SELECT tx_id, price_usd, fetched_at AS priced_at, {product("amount", "price_usd")} AS value_usd
FROM ledger AS l ASOF LEFT JOIN token_prices AS p ON p.token_symbol = l.token_symbol AND fetched_at <= occurred_at
"""

FIFO_REALIZED_GAINS = f"""
WITH {_LOTS_CTE},
taken AS (
    SELECT o.tx_id, o.user_id, o.token_symbol, o.tx_type, o.price, o.used - o.used_before AS covered_amount,
           least(o.used, l.acquired) - greatest(o.used_before, l.acquired - l.amount) AS quantity,
           l.price AS lot_price
    FROM stock AS o
    LEFT JOIN stock AS l ON l.user_id = o.user_id AND l.token_symbol = o.token_symbol AND l.is_inflow
        AND l.acquired > o.used_before AND l.acquired - l.amount < o.used
    WHERE NOT o.is_inflow
),
valued AS (
    SELECT tx_id, user_id, token_symbol, tx_type, covered_amount,
           {product("covered_amount", "price")} AS proceeds_usd, {sum_of_products("quantity", "lot_price")} AS cost_usd
    FROM taken GROUP BY tx_id, user_id, token_symbol, tx_type, covered_amount, price
)
SELECT *, proceeds_usd - cost_usd AS gain_usd FROM valued
"""

WASH_SALES = f"""
WITH ledger AS (FROM main.ledger WHERE tx_type NOT IN ('STAKE', 'UNSTAKE')),
token_prices AS (FROM main.token_prices WHERE price_usd > 0),
sales AS (
    SELECT l.*, {product("amount", "coalesce(price_usd, 0)")} AS sold_for
    FROM ledger AS l ASOF LEFT JOIN token_prices AS p ON p.token_symbol = l.token_symbol AND fetched_at <= occurred_at
)
SELECT g.tx_id, g.user_id, g.token_symbol, sold_for - cost_usd AS gain_usd, s.occurred_at AS sold_at,
       b.tx_id AS purchase_tx_id, b.occurred_at AS bought_at
FROM ({FIFO_REALIZED_GAINS}) AS g
JOIN sales AS s ON s.tx_id = g.tx_id
JOIN ledger AS b ON b.user_id = s.user_id AND b.token_symbol = s.token_symbol AND b.tx_type = 'BUY'
    AND (b.occurred_at, b.tx_id) > (s.occurred_at, s.tx_id) AND b.occurred_at <= s.occurred_at + INTERVAL 720 HOURS
WHERE g.tx_type = 'SELL' AND sold_for < cost_usd
QUALIFY row_number() OVER (PARTITION BY g.tx_id ORDER BY b.occurred_at, b.tx_id) = 1
"""

OPEN_LOT_GAINS = f"""
WITH {_LOTS_CTE}, {LATEST_PRICES_CTE},
valued AS (
    SELECT tx_id, user_id, token_symbol, occurred_at AS acquired_at, remaining_amount,
           {product("remaining_amount", "price")} AS cost_usd, {product("remaining_amount", "price_usd")} AS value_usd
    FROM (SELECT *, least(amount, acquired - used_in_all) AS remaining_amount FROM stock WHERE is_inflow)
    LEFT JOIN newest USING (token_symbol) WHERE remaining_amount > 0
)
SELECT *, value_usd - cost_usd AS gain_usd FROM valued
"""

AVERAGE_COST_BASIS = f"""
WITH {_LOTS_CTE},
walks AS (
    SELECT user_id, token_symbol, list_reduce(
        list({{'held': signed_amount, 'average': price::DOUBLE, 'released': 0::DOUBLE}} ORDER BY occurred_at, tx_id),
        lambda s, t: {{
            'held': greatest(s.held + t.held, 0),
            'average': if(t.held > 0, (s.held * s.average + t.held * t.average) / (s.held + t.held), s.average),
            'released': s.released + if(t.held > 0, 0, least(-t.held, s.held) * s.average)
        }},
        {{'held': 0::DECIMAL(38,18), 'average': 0::DOUBLE, 'released': 0::DOUBLE}}
    ) AS final
    FROM priced GROUP BY user_id, token_symbol
)
SELECT user_id, token_symbol, final.held AS held_amount, if(final.held > 0, final.average, NULL) AS average_cost_usd,
       final.released AS released_cost_usd
FROM walks
"""

MATCH_INTERNAL_TRANSFERS = f"WITH {_MATCHES_CTE} SELECT * FROM matches"

TRANSFER_CLUSTERS = f"""
WITH RECURSIVE {_MATCHES_CTE},
links AS (
    SELECT from_user_id AS user_id, to_user_id AS partner FROM matches
    UNION
    SELECT to_user_id, from_user_id FROM matches
),
reach AS (
    SELECT user_id, user_id AS member FROM links
    UNION
    SELECT reach.user_id, links.partner FROM reach JOIN links ON links.user_id = reach.member
)
SELECT user_id, min(member) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.user_id = reach.user_id) AS partner_count
FROM reach GROUP BY user_id
"""
