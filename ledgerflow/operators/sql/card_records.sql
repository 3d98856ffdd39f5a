-- Typed card rows of every Statement-*.pdf delivery (exact copies once), with ok and the
-- delivery's item number; shared head of the card queries below.
WITH card_items AS (
    SELECT *, row_number() OVER () AS item
    FROM (SELECT DISTINCT * FROM card_statement_records)
    WHERE regexp_matches(regexp_extract(statement_file_name, '([^/]*)$', 1), '^Statement-.*\.pdf$')
),
elements AS (
    SELECT item, statement_file_name, delivered_at, CAST(i - 1 AS BIGINT) AS statement_id_in_file,
           transactions[i] AS t
    FROM (SELECT *, unnest(range(1, len(transactions) + 1)) AS i FROM card_items)
),
typed AS (
    SELECT item, statement_file_name, delivered_at, statement_id_in_file,
           t.card_number AS card_number,
           CASE WHEN regexp_matches(t.amount, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(t.amount AS DECIMAL(18, 2)) END AS tx_amount,
           t.country_code AS country_code,
           CASE WHEN regexp_matches(t.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) END AS tx_date,
           t.descriptions AS descriptions,
           CASE WHEN regexp_matches(NULLIF(t.exchange_rate, ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(t.exchange_rate AS FLOAT) END AS exchange_rate,
           CASE WHEN regexp_matches(NULLIF(t.foreign_amount, ''), '^-?[0-9]+(\.[0-9]{1,2})?$')
                THEN TRY_CAST(t.foreign_amount AS DECIMAL(18, 2)) END AS foreign_amount,
           NULLIF(t.foreign_currency, '') AS foreign_currency,
           NULLIF(t.exchange_rate, '') AS rate_text,
           NULLIF(t.foreign_amount, '') AS foreign_text
    FROM elements
),
parsed AS (
    SELECT * EXCLUDE (rate_text, foreign_text),
           COALESCE(tx_amount IS NOT NULL AND tx_date IS NOT NULL
               AND (foreign_text IS NULL OR foreign_amount IS NOT NULL)
               AND (rate_text IS NULL OR exchange_rate IS NOT NULL), false) AS ok
    FROM typed
),
accepted_rows AS (
    SELECT * FROM parsed
    WHERE item NOT IN (SELECT item FROM parsed WHERE NOT ok)
),
latest AS (
    SELECT * FROM accepted_rows
    QUALIFY row_number() OVER (
        PARTITION BY statement_file_name, statement_id_in_file ORDER BY delivered_at DESC, item DESC) = 1
)
