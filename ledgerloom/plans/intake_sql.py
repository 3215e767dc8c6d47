"""DuckDB SQL reference queries for ``intake``."""

from ledgerloom.plans.shared_sql import (
    HOLDINGS_CTE,
    MOVEMENTS_CTE,
    LATEST_PRICES_CTE,
    TX_TYPES,
    rank,
    signed_amount,
    sum_of_products,
)

_CSV_FIELD_PATTERN = r'(?:[ \t]*"(?:[^"]|"")*"[ \t]*|[^",\n]*?)'

_RAW_ROWS_CTE = rf"""cells AS (
    SELECT upload_id, unnest(cells) AS cell, generate_subscripts(cells, 1) AS cell_no
    FROM (SELECT upload_id, regexp_extract_all(content || chr(10), '{_CSV_FIELD_PATTERN}(?:,|\r?\n)') AS cells FROM upload_files)
),
placed AS (
    SELECT *, trim(regexp_replace(cell, '(,|\r?\n)$', ''), ' ' || chr(9)) AS field,
           count(*) FILTER (suffix(cell, chr(10))) OVER (
               PARTITION BY upload_id ORDER BY cell_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line_no
    FROM cells
),
records AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS row_no,
           list(nullif(if(prefix(field, '"'), replace(field[2:-2], '""', '"'), field), '') ORDER BY cell_no) AS fields
    FROM placed GROUP BY upload_id, line_no
    HAVING count(*) > 1 OR min(cell) NOT IN (chr(10), chr(13) || chr(10))
),
headers AS (SELECT upload_id, fields AS names FROM records WHERE row_no = 0),
malformed AS (
    SELECT upload_id FROM upload_files
    WHERE content IS NULL OR NOT regexp_full_match(content || chr(10), '(?:{_CSV_FIELD_PATTERN}(?:,|\r?\n))*')
    UNION
    SELECT upload_id FROM records JOIN headers USING (upload_id) WHERE len(fields) != len(names)
),
raw_rows AS (
    SELECT upload_id, row_no, user_id,
           fields[list_position(names, 'external_tx_id')] AS external_tx_id,
           fields[list_position(names, 'token_symbol')] AS token_symbol,
           fields[list_position(names, 'tx_type')] AS tx_type,
           fields[list_position(names, 'amount')] AS amount,
           fields[list_position(names, 'occurred_at')] AS occurred_at
    FROM records JOIN headers USING (upload_id) JOIN upload_files USING (upload_id)
    WHERE row_no > 0 AND upload_id NOT IN (FROM malformed)
)"""

_VALIDATED_CTE = rf"""{_RAW_ROWS_CTE},
converted AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(amount, '\+?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN nullif(try_cast(amount AS DECIMAL(38,18)), 0) END AS amount,
        CASE WHEN regexp_full_match(occurred_at,
                 '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
             THEN if(regexp_matches(occurred_at, ':.*[Z+-]'), try_cast(occurred_at AS TIMESTAMPTZ),
                     try_cast(occurred_at AS TIMESTAMP) AT TIME ZONE 'UTC') END AS occurred_at)
    FROM raw_rows
),
checked AS (
    SELECT *, list_filter([
        if(token_symbol IS NULL, 'token_symbol missing', NULL), if(tx_type IS NULL, 'tx_type missing', NULL),
        if(amount IS NULL, 'amount invalid', NULL), if(occurred_at IS NULL, 'occurred_at invalid', NULL)
    ], lambda e: e IS NOT NULL) AS errors
    FROM converted
)"""

IMPORT_CTE = f"""{_VALIDATED_CTE},
valid AS (
    SELECT *, external_tx_id IS NOT NULL AND (
               row_number() OVER (PARTITION BY upload_id, external_tx_id ORDER BY row_no) > 1
               OR EXISTS (FROM ledger AS l WHERE l.user_id = c.user_id AND l.external_tx_id = c.external_tx_id)
           ) AS is_duplicate
    FROM checked AS c WHERE len(errors) = 0
),
violations AS (
    SELECT upload_id, min(row_no) AS row_no,
           arg_min(if(tx_type NOT IN {TX_TYPES}, 'BAD_TYPE', 'UNKNOWN_TOKEN'), row_no) AS reason
    FROM valid
    WHERE tx_type NOT IN {TX_TYPES} OR (NOT is_duplicate AND token_symbol NOT IN (SELECT symbol FROM tokens))
    GROUP BY upload_id
),
fates AS (
    SELECT upload_id, user_id, file_path, uploaded_at, fatal, if(fatal = reason, row_no, NULL) AS fatal_row_no
    FROM (
        SELECT *, CASE WHEN upload_id IN (FROM malformed) THEN 'MALFORMED'
                       WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN 'UNKNOWN_OWNER'
                       ELSE reason END AS fatal
        FROM upload_files LEFT JOIN violations USING (upload_id)
    )
),
imported AS (
    SELECT upload_id AS source_file_id, row_no, user_id, external_tx_id, token_symbol, tx_type, amount,
           0::DECIMAL(38,18) AS fee, occurred_at, {signed_amount()} AS signed_amount
    FROM valid JOIN fates USING (upload_id, user_id) WHERE fatal IS NULL AND NOT is_duplicate
    QUALIFY external_tx_id IS NULL
        OR row_number() OVER (PARTITION BY user_id, external_tx_id ORDER BY uploaded_at, upload_id, row_no) = 1
),
counted AS (
    SELECT f.upload_id, f.user_id, string_split(file_path, '/')[-1] AS filename, count(row_no) AS total_rows,
           count(*) FILTER (len(errors) = 0 AND fatal IS NULL) AS processed_rows,
           count(*) FILTER (len(errors) > 0) + (fatal IS NOT NULL)::INT AS invalid_rows,
           (SELECT count(*) FROM imported WHERE source_file_id = f.upload_id) AS inserted_rows
    FROM fates AS f LEFT JOIN checked AS c ON c.upload_id = f.upload_id
    GROUP BY f.upload_id, f.user_id, file_path, fatal
),
reports AS (
    SELECT *, CASE WHEN invalid_rows = 0 THEN 'COMPLETED' WHEN processed_rows > 0 THEN 'PARTIAL'
                   ELSE 'FAILED' END AS status
    FROM counted
)"""

REGISTER_UPLOADS = """
SELECT upload_id, user_id, string_split(file_path, '/')[-1] AS filename, 'UPLOADED' AS status,
       0::BIGINT AS total_rows, 0::BIGINT AS processed_rows, 0::BIGINT AS invalid_rows,
       0::BIGINT AS inserted_rows, uploaded_at
FROM upload_files
"""

READ_UPLOAD_ROWS = f"WITH {_RAW_ROWS_CTE} SELECT * FROM raw_rows"

VALIDATE_UPLOAD_ROWS = f"WITH {_VALIDATED_CTE} SELECT upload_id, row_no, amount, occurred_at, errors FROM checked"

UPLOAD_ERROR_REPORTS = f"""
WITH {IMPORT_CTE},
listed AS (
    SELECT upload_id, list({{'row_no': row_no, 'errors': errors}} ORDER BY row_no) AS row_errors
    FROM checked WHERE len(errors) > 0 GROUP BY upload_id
)
SELECT upload_id, coalesce(row_errors, []) AS row_errors, fatal, fatal_row_no
FROM fates LEFT JOIN listed USING (upload_id)
"""

IMPORTED_TRANSACTIONS = f"WITH {IMPORT_CTE} SELECT * FROM imported"

UPLOAD_ROW_OUTCOMES = f"""
WITH {IMPORT_CTE}
SELECT upload_id, row_no, user_id, external_tx_id,
       CASE WHEN len(errors) > 0 THEN 'INVALID' WHEN fatal IS NOT NULL THEN 'REFUSED'
            WHEN EXISTS (FROM imported AS i WHERE source_file_id = upload_id AND i.row_no = c.row_no) THEN 'INSERTED'
            ELSE 'DUPLICATE' END AS outcome
FROM checked AS c JOIN fates USING (upload_id, user_id)
"""

IMPORT_CSV_UPLOADS = f"""
WITH {IMPORT_CTE}
SELECT upload_id, user_id, filename, status, total_rows, processed_rows, invalid_rows, inserted_rows FROM reports
"""

RECONCILE_UPLOADS = f"""
WITH {IMPORT_CTE},
traced AS (
    SELECT source_file_id AS upload_id, count(*) AS n, if(count(DISTINCT user_id) = 1, min(user_id), NULL) AS only_user
    FROM (SELECT source_file_id, user_id FROM ledger UNION ALL SELECT source_file_id, user_id FROM imported)
    WHERE source_file_id IS NOT NULL GROUP BY source_file_id
)
SELECT upload_id, if(status IS NULL, only_user, user_id) AS user_id, inserted_rows AS reported_rows,
       coalesce(n, 0) AS ledger_rows,
       CASE WHEN status IS NULL THEN 'MISSING_UPLOAD' WHEN reported_rows != ledger_rows THEN 'COUNT_MISMATCH'
            ELSE 'OK' END AS verdict
FROM reports FULL JOIN traced USING (upload_id)
"""

IMPORT_AND_RERANK = f"""
WITH {IMPORT_CTE}, {MOVEMENTS_CTE}, {LATEST_PRICES_CTE},
priced AS (
    SELECT * FROM (
        SELECT user_id, token_symbol, signed_amount, false AS is_new FROM moves
        UNION ALL
        SELECT user_id, token_symbol, signed_amount, true FROM imported
    ) LEFT JOIN newest USING (token_symbol)
),
earlier AS (
    SELECT *, {rank("value_before_usd")} AS rank_before FROM (
        SELECT user_id, {sum_of_products("signed_amount", "price_usd")} AS value_before_usd
        FROM priced WHERE NOT is_new GROUP BY user_id
    )
),
later AS (
    SELECT user_id, count(*) FILTER (is_new) AS inserted_rows,
           {sum_of_products("signed_amount", "price_usd")} AS value_after_usd
    FROM priced GROUP BY user_id
)
SELECT user_id, inserted_rows, value_before_usd, value_after_usd, rank_before, {rank("value_after_usd")} AS rank_after
FROM later LEFT JOIN earlier USING (user_id)
"""

_STORED_CTE = f"""requests AS (
    SELECT DISTINCT *,
           coalesce(tx_type IN {TX_TYPES} AND amount > 0 AND occurred_at IS NOT NULL, false) AS is_valid,
           EXISTS (FROM app_users AS u WHERE u.user_id = d.user_id) AS has_user,
           EXISTS (FROM tokens WHERE symbol = token_symbol) AS has_token
    FROM direct_inserts AS d
),
judged AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'INVALID'
        WHEN EXISTS (FROM ledger AS l WHERE l.user_id = r.user_id AND l.external_tx_id = r.external_tx_id)
          OR EXISTS (FROM requests AS e WHERE e.user_id = r.user_id AND e.external_tx_id = r.external_tx_id
                     AND e.request_no < r.request_no AND e.is_valid AND e.has_user AND e.has_token) THEN 'DUPLICATE'
        WHEN NOT has_user THEN 'UNKNOWN_USER'
        WHEN NOT has_token THEN 'UNKNOWN_TOKEN'
        ELSE 'INSERTED' END AS outcome
    FROM requests AS r
),
stored AS (SELECT *, if(outcome = 'INSERTED', {signed_amount()}, NULL) AS signed_amount FROM judged)"""

INSERT_TRANSACTIONS = f"""
WITH {HOLDINGS_CTE}, {_STORED_CTE}
SELECT request_no, outcome, signed_amount,
       CASE WHEN outcome = 'INSERTED' THEN coalesce(total_amount, 0)
           + sum(signed_amount) OVER (PARTITION BY user_id, token_symbol ORDER BY request_no) END AS holding_after
FROM stored LEFT JOIN holdings USING (user_id, token_symbol)
"""

APPEND_TRANSACTIONS = f"""
WITH {_STORED_CTE}
SELECT request_no, user_id, external_tx_id, token_symbol, tx_type, amount, coalesce(fee, 0) AS fee, occurred_at,
       NULL::VARCHAR AS source_file_id, received_at AS created_at, received_at AS updated_at, signed_amount
FROM stored WHERE outcome = 'INSERTED'
"""

HOLDINGS_AFTER_INSERT = f"""
WITH {MOVEMENTS_CTE}, {_STORED_CTE}
SELECT user_id, token_symbol, sum(signed_amount) AS total_amount, max(created_at) AS updated_at
FROM (
    SELECT user_id, token_symbol, signed_amount, created_at FROM moves
    UNION ALL
    SELECT user_id, token_symbol, signed_amount, received_at FROM stored WHERE outcome = 'INSERTED'
) GROUP BY user_id, token_symbol
"""
