SELECT COALESCE(c.statement_file_name, l.statement_file_name) AS statement_file_name,
       COALESCE(c.statement_id_in_file, l.statement_id_in_file) AS statement_id_in_file,
       CASE WHEN l.item IS NOT NULL THEN l.card_number ELSE c.card_number END AS card_number,
       CASE WHEN l.item IS NOT NULL THEN l.tx_amount ELSE c.tx_amount END AS tx_amount,
       CASE WHEN l.item IS NOT NULL THEN l.country_code ELSE c.country_code END AS country_code,
       CASE WHEN l.item IS NOT NULL THEN l.tx_date ELSE c.tx_date END AS tx_date,
       CASE WHEN l.item IS NOT NULL THEN l.descriptions ELSE c.descriptions END AS descriptions,
       CASE WHEN l.item IS NOT NULL THEN l.exchange_rate ELSE c.exchange_rate END AS exchange_rate,
       CASE WHEN l.item IS NOT NULL THEN l.foreign_amount ELSE c.foreign_amount END AS foreign_amount,
       CASE WHEN l.item IS NOT NULL THEN l.foreign_currency ELSE c.foreign_currency END AS foreign_currency,
       c.tx_category, c.remarks, c.recurrence, c.direct_debit_link
FROM credit_card_transactions c
FULL OUTER JOIN latest l
  ON c.statement_file_name = l.statement_file_name AND c.statement_id_in_file = l.statement_id_in_file
