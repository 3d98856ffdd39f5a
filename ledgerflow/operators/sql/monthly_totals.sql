SELECT mo.month,
       CAST(COALESCE(SUM(t.tx_amount), 0) AS DECIMAL(28, 2)) AS total_flow,
       CAST(COALESCE(SUM(t.tx_amount) FILTER (WHERE t.tx_amount > 0), 0) AS DECIMAL(28, 2)) AS total_expenditure
FROM months mo LEFT JOIN totals t ON t.month = mo.month
GROUP BY mo.month
