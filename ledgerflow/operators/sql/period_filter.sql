SELECT id, tx_date FROM debit_transactions WHERE tx_date BETWEEN DATE '@start@' AND DATE '@end@'
