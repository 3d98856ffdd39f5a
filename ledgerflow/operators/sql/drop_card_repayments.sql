SELECT d.id, d.tx_date FROM debit_transactions d
WHERE NOT EXISTS (
    SELECT 1 FROM credit_card_transactions c
    WHERE c.direct_debit_link = d.id
      AND c.tx_date BETWEEN DATE '@lookback_start@' AND DATE '@end@')
