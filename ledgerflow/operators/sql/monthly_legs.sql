-- Statement rows of every calendar month from @first_month@ to @last_month@, each month
-- judged by the single-period rules with its own start and end; card look-back @lookback@ months.
WITH months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '@first_month@', DATE '@last_month@', INTERVAL 1 MONTH) AS t(m)
),
debit_leg AS (
    SELECT mo.month, 'debit:' || d.bank AS source, CAST(d.id AS VARCHAR) AS id,
           CAST(d.tx_amount - COALESCE((
               SELECT SUM(l.tx_amount_borrowed) FROM loans l
               WHERE l.debit_tx_reference = d.id AND l.tx_date BETWEEN mo.month AND mo.month_end), 0)
               AS DECIMAL(18, 2)) AS tx_amount,
           d.tx_category AS tx_category_id, d.remarks,
           CASE WHEN d.bank = 'abn_current' THEN d.desc_json ELSE d.description END AS description,
           d.tx_date
    FROM months mo JOIN debit_transactions d ON d.tx_date BETWEEN mo.month AND mo.month_end
    WHERE NOT EXISTS (
          SELECT 1 FROM manual_transactions m
          WHERE m.correcting_debit_tx_ref = d.id AND m.correcting_tx_date BETWEEN mo.month AND mo.month_end)
      AND NOT EXISTS (
          SELECT 1 FROM credit_card_transactions c
          WHERE c.direct_debit_link = d.id
            AND c.tx_date BETWEEN CAST(mo.month - INTERVAL @lookback@ MONTH AS DATE) AND mo.month_end)
),
card_leg AS (
    SELECT mo.month, 'credit' AS source,
           k.statement_file_name || ', ' || CAST(k.statement_id_in_file AS VARCHAR) AS id,
           k.tx_amount, k.tx_category AS tx_category_id, k.remarks,
           CASE WHEN k.descriptions IS NULL THEN NULL ELSE
             '{' || array_to_string(list_transform(k.descriptions, lambda x:
                 CASE WHEN x IS NULL THEN 'NULL'
                      WHEN x = '' OR upper(x) = 'NULL' OR regexp_matches(x, '[ \t\n\r\f\x0B{},"\\]')
                      THEN '"' || regexp_replace(x, '(["\\])', '\\\1', 'g') || '"'
                      ELSE x END), ',') || '}' END AS description,
           k.tx_date
    FROM months mo JOIN credit_card_transactions k ON k.tx_date BETWEEN mo.month AND mo.month_end
    WHERE k.direct_debit_link IS NULL
),
manual_leg AS (
    SELECT mo.month, 'manual' AS source, CAST(m.id AS VARCHAR) AS id, m.tx_amount,
           m.tx_category AS tx_category_id, m.remarks, m.description, m.tx_date
    FROM months mo JOIN manual_transactions m ON m.tx_date BETWEEN mo.month AND mo.month_end
),
unified AS (
    SELECT * FROM debit_leg UNION ALL SELECT * FROM card_leg UNION ALL SELECT * FROM manual_leg
),
statement AS (
    SELECT u.month, CAST(-u.tx_amount AS DECIMAL(18, 2)) AS tx_amount, u.source, u.id,
           COALESCE(c.category, 'na') AS category, COALESCE(c.subcategory, 'na') AS subcategory,
           u.remarks, u.description, u.tx_date
    FROM unified u LEFT JOIN tx_categories c ON c.id = u.tx_category_id
    WHERE COALESCE(c.category, 'na') NOT IN (@excluded@)
),
totals AS (
    SELECT month, category, subcategory, CAST(SUM(tx_amount) AS DECIMAL(28, 2)) AS tx_amount
    FROM statement GROUP BY month, category, subcategory
)
