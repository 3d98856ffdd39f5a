SELECT m.id, m.tx_amount, c.category, c.subcategory, m.remarks, m.recurrence, m.description, m.tx_date,
       row_number() OVER (ORDER BY c.category IS NOT NULL, m.tx_date DESC, m.id DESC) AS ordinal
FROM manual_transactions m LEFT JOIN tx_categories c ON c.id = m.tx_category
WHERE m.tx_date BETWEEN DATE '@start@' AND DATE '@end@'
