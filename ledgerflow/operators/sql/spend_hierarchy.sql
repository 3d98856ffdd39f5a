SELECT 2 AS level, category, subcategory, tx_amount FROM totals WHERE tx_amount > 0
UNION ALL
SELECT 1, category, NULL, CAST(SUM(tx_amount) AS DECIMAL(28, 2)) FROM totals WHERE tx_amount > 0 GROUP BY category
UNION ALL
SELECT 0, NULL, NULL, CAST(COALESCE(SUM(tx_amount), 0) AS DECIMAL(28, 2)) FROM totals WHERE tx_amount > 0
