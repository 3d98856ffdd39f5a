WITH placed AS (
    SELECT *, min(id) OVER same AS kept, count(*) OVER same AS copies
    FROM debit_transactions
    WINDOW same AS (PARTITION BY tx_date, tx_amount, start_balance, end_balance, account, currency, description, bank)
),
named AS (
    SELECT direct_debit_link AS id FROM credit_card_transactions
    UNION ALL SELECT correcting_debit_tx_ref FROM manual_transactions
    UNION ALL SELECT debit_tx_reference FROM loans
),
uses AS (SELECT kept, count(*) AS named_by FROM named JOIN placed USING (id) GROUP BY kept)
SELECT p.kept AS id,
       first(tx_category ORDER BY p.id) FILTER (WHERE tx_category IS NOT NULL) AS tx_category,
       first(remarks ORDER BY p.id) FILTER (WHERE remarks IS NOT NULL) AS remarks,
       first(recurrence ORDER BY p.id) FILTER (WHERE recurrence IS NOT NULL) AS recurrence,
       any_value(copies) AS copies, COALESCE(any_value(named_by), 0) AS named_by
FROM placed p LEFT JOIN uses u ON u.kept = p.kept
GROUP BY p.kept
