SELECT mo.month,
       CAST(COALESCE(SUM(s.tx_amount) FILTER (WHERE s.tx_amount > 0), 0) AS DECIMAL(28, 2)) AS spending,
       CAST(COALESCE(SUM(s.tx_amount) FILTER (WHERE s.tx_amount > 0 AND s.category = 'na'), 0) AS DECIMAL(28, 2)) AS unlabelled,
       CAST(count(s.month) FILTER (WHERE s.category = 'na') AS BIGINT) AS unlabelled_rows,
       CASE WHEN SUM(s.tx_amount) FILTER (WHERE s.tx_amount > 0) > 0
            THEN CAST(round(COALESCE(SUM(s.tx_amount) FILTER (WHERE s.tx_amount > 0 AND s.category = 'na'), 0)
                            / SUM(s.tx_amount) FILTER (WHERE s.tx_amount > 0), 4) AS DECIMAL(10, 4)) END AS unlabelled_share
FROM months mo LEFT JOIN statement s ON s.month = mo.month
GROUP BY mo.month
