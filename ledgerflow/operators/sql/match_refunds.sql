WITH own AS (
  SELECT *, lower(trim(descriptions[1], ' ')) AS payee FROM credit_card_transactions WHERE direct_debit_link IS NULL
)
SELECT r.statement_file_name, r.statement_id_in_file, p.statement_file_name AS purchase_file_name,
  p.statement_id_in_file AS purchase_id_in_file, p.tx_category
FROM own r JOIN own p ON p.card_number = r.card_number AND p.payee = r.payee AND p.tx_date <= r.tx_date AND -p.tx_amount >= r.tx_amount
WHERE r.tx_amount > 0 AND p.tx_amount < 0 AND r.payee <> ''
QUALIFY row_number() OVER (
  PARTITION BY r.statement_file_name, r.statement_id_in_file ORDER BY p.tx_date DESC, p.statement_file_name DESC, p.statement_id_in_file DESC
) = 1
