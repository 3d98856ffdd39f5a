SELECT lower(trim(counterparty)) AS counterparty, currency, count(*) AS open_loans,
       CAST(sum(tx_amount_borrowed) AS DECIMAL(28, 2)) AS balance, min(tx_date) AS oldest
FROM loans l
WHERE is_settlement IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM loans s WHERE s.id = l.settling_loan_tx_link)
GROUP BY ALL
