SELECT 'tx_categories' AS table_name, count(*) AS row_count FROM tx_categories
UNION ALL SELECT 'debit_transactions', count(*) FROM debit_transactions
UNION ALL SELECT 'credit_card_transactions', count(*) FROM credit_card_transactions
UNION ALL SELECT 'manual_transactions', count(*) FROM manual_transactions
UNION ALL SELECT 'loans', count(*) FROM loans
