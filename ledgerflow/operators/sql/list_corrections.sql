SELECT id, tx_amount, currency, description, tx_date, remarks,
       row_number() OVER (ORDER BY id DESC) AS ordinal
FROM manual_transactions WHERE correcting_tx_date BETWEEN DATE '@start@' AND DATE '@end@'
