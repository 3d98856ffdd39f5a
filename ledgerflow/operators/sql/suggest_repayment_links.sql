WITH pairs AS (
  SELECT c.statement_file_name, c.statement_id_in_file, d.id
  FROM credit_card_transactions c
  JOIN debit_transactions d ON c.tx_amount + d.tx_amount = 0 AND c.tx_date BETWEEN d.tx_date - INTERVAL 1 MONTH AND d.tx_date
  WHERE c.direct_debit_link IS NULL AND contains(lower(d.description), lower('INT CARD SERVICES'))
    AND d.id NOT IN (SELECT direct_debit_link FROM credit_card_transactions WHERE direct_debit_link IS NOT NULL)
)
SELECT statement_file_name, statement_id_in_file, count(*) AS candidates,
  CASE WHEN count(*) = 1 AND min(cards) = 1 THEN min(id) END AS debit_id
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS cards FROM pairs)
GROUP BY ALL
