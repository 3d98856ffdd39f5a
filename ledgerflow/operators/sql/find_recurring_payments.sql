WITH rows AS (
  SELECT 'debit' AS ledger, id, NULL::VARCHAR AS statement_file_name, NULL::BIGINT AS statement_id_in_file,
    bank || ' ' || CASE WHEN bank = 'bunq' THEN split_part(account, ':', 1) ELSE account END AS account, tx_amount, tx_date, description AS text
  FROM debit_transactions
  UNION ALL SELECT 'card', NULL, statement_file_name, statement_id_in_file, card_number, tx_amount, tx_date, array_to_string(descriptions, '')
  FROM credit_card_transactions
  UNION ALL SELECT 'manual', id, NULL, NULL, '', tx_amount, tx_date, description FROM manual_transactions
),
payments AS (
  SELECT *, tx_amount > 0 AS incoming, regexp_replace(lower(text), '[ \r\n0-9]', '', 'g') AS payee
  FROM rows WHERE tx_amount <> 0 AND tx_date IS NOT NULL AND account IS NOT NULL
),
dates AS (SELECT DISTINCT ledger, account, incoming, payee, tx_date FROM payments WHERE payee <> ''),
-- Every chain of three dates with nothing in between that are one period apart.
chains AS (
  SELECT ledger, account, incoming, payee, period, unnest([a, b, tx_date]) AS tx_date
  FROM (
    SELECT *, lag(tx_date, 2) OVER w AS a, lag(tx_date) OVER w AS b FROM dates
    WINDOW w AS (PARTITION BY ledger, account, incoming, payee ORDER BY tx_date)
  ), (VALUES (1), (12)) periods(period)
  WHERE abs(date_diff('day', (a + to_months(period))::DATE, b)) <= 3 AND abs(date_diff('day', (b + to_months(period))::DATE, tx_date)) <= 3
)
SELECT ledger, id, statement_file_name, statement_id_in_file, CASE min(period) WHEN 1 THEN 'Monthly' ELSE 'Yearly' END AS recurrence
FROM payments JOIN chains USING (ledger, account, incoming, payee, tx_date)
GROUP BY ALL
