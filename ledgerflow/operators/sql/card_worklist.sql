SELECT k.statement_file_name, k.statement_id_in_file, k.tx_amount, c.category, c.subcategory,
       k.remarks, k.recurrence, k.descriptions, k.tx_date,
       row_number() OVER (ORDER BY c.category IS NOT NULL, k.tx_date DESC,
                          k.statement_file_name ASC, k.statement_id_in_file DESC) AS ordinal
FROM credit_card_transactions k LEFT JOIN tx_categories c ON c.id = k.tx_category
WHERE k.direct_debit_link IS NULL AND k.tx_date BETWEEN DATE '@start@' AND DATE '@end@'
