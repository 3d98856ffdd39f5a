SELECT d.id, d.tx_date FROM debit_transactions d
WHERE NOT EXISTS (
    SELECT 1 FROM manual_transactions m
    WHERE m.correcting_debit_tx_ref = d.id
      AND m.correcting_tx_date BETWEEN DATE '@start@' AND DATE '@end@')
