WITH ledger AS (
    SELECT *, CASE WHEN bank = 'bunq' THEN split_part(account, ':', 1) ELSE account END AS holder
    FROM (SELECT false AS archived, * FROM debit_transactions UNION ALL BY NAME SELECT true AS archived, * FROM debit_archive)
    WHERE account IS NOT NULL AND tx_date IS NOT NULL
),
dated AS (
    SELECT *, (SELECT max(e.tx_date) FROM ledger e
               WHERE e.bank = l.bank AND e.holder = l.holder AND e.tx_date < l.tx_date) AS previous_date
    FROM ledger l
)
SELECT archived, id, bank, holder AS account, tx_date, start_balance, previous_date
FROM dated d
WHERE start_balance IS NOT NULL AND previous_date IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM ledger e
      WHERE e.bank = d.bank AND e.holder = d.holder AND e.end_balance = d.start_balance
        AND (e.tx_date = d.previous_date OR (e.tx_date = d.tx_date AND (e.id <> d.id OR e.archived <> d.archived))))
