WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(DATE '@first_month@', DATE '@last_month@', INTERVAL 1 MONTH) AS t(m)
),
repayments AS (
    SELECT CAST(date_trunc('month', tx_date) AS DATE) AS month, tx_amount, direct_debit_link
    FROM credit_card_transactions
    WHERE tx_date BETWEEN DATE '@first_month@' AND CAST(DATE '@last_month@' + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE)
      AND (direct_debit_link IS NOT NULL
           OR len(list_filter(COALESCE(descriptions, []), lambda x: upper(trim(x)) = 'PAYMENT')) > 0)
)
SELECT m.month,
       CAST(count(r.month) AS BIGINT) AS repayments,
       CAST(count(r.direct_debit_link) AS BIGINT) AS linked,
       CAST(count(r.month) FILTER (WHERE r.direct_debit_link IS NULL) AS BIGINT) AS unlinked,
       CAST(COALESCE(SUM(r.tx_amount) FILTER (WHERE r.direct_debit_link IS NULL), 0) AS DECIMAL(28, 2)) AS unlinked_amount
FROM months m LEFT JOIN repayments r ON r.month = m.month
GROUP BY m.month
