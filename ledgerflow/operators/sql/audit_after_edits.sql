-- The references of the tables that are left after the delete requests. New rows name nothing but the debit they split, whose date they carry.
WITH manual AS (SELECT * FROM manual_transactions WHERE id NOT IN (SELECT manual_id FROM entry_requests WHERE action = 'delete_manual' AND manual_id IS NOT NULL)),
loan AS (SELECT * FROM loans WHERE id NOT IN (SELECT loan_id FROM entry_requests WHERE action = 'delete_loan' AND loan_id IS NOT NULL)),
category AS (SELECT * FROM tx_categories WHERE id NOT IN (SELECT category_id FROM entry_requests WHERE action = 'delete_category' AND category_id IS NOT NULL)),
card AS (SELECT *, statement_file_name || ', ' || statement_id_in_file AS row_id FROM credit_card_transactions),
links AS (
  SELECT 'debit_transactions' AS table_name, d.id::VARCHAR AS row_id, 'tx_category' AS column_name, c.id IS NULL AS missing, true AS dated, true AS cancels
  FROM debit_transactions d LEFT JOIN category c ON c.id = d.tx_category WHERE d.tx_category IS NOT NULL
  UNION ALL SELECT 'credit_card_transactions', d.row_id, 'tx_category', c.id IS NULL, true, true
  FROM card d LEFT JOIN category c ON c.id = d.tx_category WHERE d.tx_category IS NOT NULL
  UNION ALL SELECT 'manual_transactions', d.id::VARCHAR, 'tx_category', c.id IS NULL, true, true
  FROM manual d LEFT JOIN category c ON c.id = d.tx_category WHERE d.tx_category IS NOT NULL
  UNION ALL SELECT 'credit_card_transactions', c.row_id, 'direct_debit_link', d.id IS NULL, true, c.tx_amount + d.tx_amount = 0
  FROM card c LEFT JOIN debit_transactions d ON d.id = c.direct_debit_link WHERE c.direct_debit_link IS NOT NULL
  UNION ALL SELECT 'manual_transactions', m.id::VARCHAR, 'correcting_debit_tx_ref', d.id IS NULL, m.correcting_tx_date = d.tx_date, true
  FROM manual m LEFT JOIN debit_transactions d ON d.id = m.correcting_debit_tx_ref WHERE m.correcting_debit_tx_ref IS NOT NULL
  UNION ALL SELECT 'loans', l.id::VARCHAR, 'settling_loan_tx_link', s.id IS NULL, true, true
  FROM loan l LEFT JOIN loan s ON s.id = l.settling_loan_tx_link WHERE l.settling_loan_tx_link IS NOT NULL
  UNION ALL SELECT 'loans', l.id::VARCHAR, 'debit_tx_reference', d.id IS NULL, l.tx_date = d.tx_date, true
  FROM loan l LEFT JOIN debit_transactions d ON d.id = l.debit_tx_reference WHERE l.debit_tx_reference IS NOT NULL
  UNION ALL SELECT 'loans', l.id::VARCHAR, 'manual_tx_reference', m.id IS NULL, l.tx_date = m.tx_date, true
  FROM loan l LEFT JOIN manual m ON m.id = l.manual_tx_reference WHERE l.manual_tx_reference IS NOT NULL
  UNION ALL SELECT 'loans', l.id::VARCHAR, 'credit_tx_stmt_file_ref', c.row_id IS NULL, l.tx_date = c.tx_date, true
  FROM loan l LEFT JOIN card c ON c.statement_file_name = l.credit_tx_stmt_file_ref AND c.statement_id_in_file = l.credit_tx_stmt_id_ref
  WHERE l.credit_tx_stmt_file_ref IS NOT NULL OR l.credit_tx_stmt_id_ref IS NOT NULL
)
SELECT table_name, row_id, column_name, 'missing' AS problem FROM links WHERE missing
UNION ALL SELECT table_name, row_id, column_name, 'date' FROM links WHERE NOT missing AND dated IS NOT true
UNION ALL SELECT table_name, row_id, column_name, 'amount' FROM links WHERE NOT missing AND cancels IS NOT true
UNION ALL SELECT 'loans', s.id::VARCHAR, 'settling_loan_tx_link', 'amount' FROM loan s
LEFT JOIN (SELECT settling_loan_tx_link AS id, sum(tx_amount_borrowed) AS total, bool_or(tx_amount_borrowed IS NULL) AS unknown FROM loan GROUP BY 1) l ON l.id = s.id
WHERE s.is_settlement AND (s.tx_amount_borrowed + coalesce(l.total, 0) = 0 AND NOT coalesce(l.unknown, false)) IS NOT true
