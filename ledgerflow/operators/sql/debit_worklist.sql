SELECT d.id, d.bank, d.account, d.tx_amount, c.category, c.subcategory, d.remarks, d.recurrence,
       d.description, d.desc_json, d.tx_date, d.start_balance, d.end_balance,
       row_number() OVER (ORDER BY c.category IS NOT NULL, d.tx_date DESC, d.id DESC) AS ordinal
FROM debit_transactions d LEFT JOIN tx_categories c ON c.id = d.tx_category
WHERE d.tx_date BETWEEN DATE '@start@' AND DATE '@end@'
