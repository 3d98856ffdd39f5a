, foreign_currency_days AS (
    SELECT foreign_currency, tx_date, CAST(SUM(abs(tx_amount)) AS DOUBLE) / CAST(SUM(abs(foreign_amount)) AS DOUBLE) AS rate
    FROM credit_card_transactions
    WHERE tx_amount IS NOT NULL AND tx_date IS NOT NULL AND foreign_amount <> 0
    GROUP BY foreign_currency, tx_date
),
with_currency AS (
    SELECT s.*, COALESCE(d.currency, m.currency, 'EUR') AS currency
    FROM statement s
    LEFT JOIN debit_transactions d ON s.source = 'debit:' || d.bank AND s.id = CAST(d.id AS VARCHAR)
    LEFT JOIN manual_transactions m ON s.source = 'manual' AND s.id = CAST(m.id AS VARCHAR)
)
SELECT source, id, category, subcategory, w.tx_date, tx_amount, currency,
       CAST(tx_amount AS DOUBLE) * CASE WHEN currency = 'EUR' THEN 1 ELSE r.rate END AS euros
FROM with_currency w
ASOF LEFT JOIN foreign_currency_days r ON r.foreign_currency = w.currency AND r.tx_date <= w.tx_date
