SELECT debit_tx_reference, CAST(borrowed AS DECIMAL(28, 2)) AS tx_amount_borrowed FROM adjustments
