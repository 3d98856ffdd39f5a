-- Report legs of the period [@start@, @end@] with the card look-back from @lookback_start@.
-- Shared head of the report queries below; each appends its own final SELECT.
WITH adjustments AS (
    SELECT debit_tx_reference, SUM(tx_amount_borrowed) AS borrowed
    FROM loans
    WHERE tx_date BETWEEN DATE '@start@' AND DATE '@end@' AND debit_tx_reference IS NOT NULL
    GROUP BY debit_tx_reference
),
debit_leg AS (
    SELECT 'debit:' || d.bank AS source,
           CAST(d.id AS VARCHAR) AS id,
           CAST(d.tx_amount - COALESCE(a.borrowed, 0) AS DECIMAL(18, 2)) AS tx_amount,
           d.tx_category AS tx_category_id,
           d.remarks,
           CASE WHEN d.bank = 'abn_current' THEN d.desc_json ELSE d.description END AS description,
           d.tx_date
    FROM debit_transactions d
    LEFT JOIN adjustments a ON a.debit_tx_reference = d.id
    WHERE d.tx_date BETWEEN DATE '@start@' AND DATE '@end@'
      AND NOT EXISTS (
          SELECT 1 FROM manual_transactions m
          WHERE m.correcting_debit_tx_ref = d.id
            AND m.correcting_tx_date BETWEEN DATE '@start@' AND DATE '@end@')
      AND NOT EXISTS (
          SELECT 1 FROM credit_card_transactions c
          WHERE c.direct_debit_link = d.id
            AND c.tx_date BETWEEN DATE '@lookback_start@' AND DATE '@end@')
),
card_leg AS (
    SELECT 'credit' AS source,
           statement_file_name || ', ' || CAST(statement_id_in_file AS VARCHAR) AS id,
           tx_amount,
           tx_category AS tx_category_id,
           remarks,
           CASE WHEN descriptions IS NULL THEN NULL ELSE
             '{' || array_to_string(list_transform(descriptions, lambda x:
                 CASE WHEN x IS NULL THEN 'NULL'
                      WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[ \t\n\r\f\x0B{},"\\]')
                      THEN '"' || regexp_replace(x, '(["\\])', '\\\1', 'g') || '"'
                      ELSE x END), ',') || '}' END AS description,
           tx_date
    FROM credit_card_transactions
    WHERE direct_debit_link IS NULL AND tx_date BETWEEN DATE '@start@' AND DATE '@end@'
),
manual_leg AS (
    SELECT 'manual' AS source, CAST(id AS VARCHAR) AS id, tx_amount, tx_category AS tx_category_id,
           remarks, description, tx_date
    FROM manual_transactions
    WHERE tx_date BETWEEN DATE '@start@' AND DATE '@end@'
),
unified AS (
    SELECT * FROM debit_leg UNION ALL SELECT * FROM card_leg UNION ALL SELECT * FROM manual_leg
),
categorised AS (
    SELECT u.source, u.id, u.tx_amount,
           COALESCE(c.category, 'na') AS category, COALESCE(c.subcategory, 'na') AS subcategory,
           u.remarks, u.description, u.tx_date
    FROM unified u LEFT JOIN tx_categories c ON c.id = u.tx_category_id
),
statement AS (
    SELECT CAST(-tx_amount AS DECIMAL(18, 2)) AS tx_amount, source, id, category, subcategory,
           remarks, description, tx_date
    FROM categorised
    WHERE category NOT IN (@excluded@)
),
totals AS (
    SELECT category, subcategory, CAST(SUM(tx_amount) AS DECIMAL(28, 2)) AS tx_amount
    FROM statement GROUP BY category, subcategory
)
