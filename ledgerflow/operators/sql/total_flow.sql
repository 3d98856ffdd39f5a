SELECT CAST(COALESCE(SUM(tx_amount), 0) AS DECIMAL(28, 2)) AS total_flow FROM statement
