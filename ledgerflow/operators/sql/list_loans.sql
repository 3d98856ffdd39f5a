SELECT id, tx_amount_borrowed, is_settlement, counterparty, remarks, tx_date, currency,
       foreign_amt_borrowed, debit_tx_reference, settling_loan_tx_link,
       row_number() OVER (ORDER BY id DESC) AS ordinal
FROM loans WHERE tx_date BETWEEN DATE '@start@' AND DATE '@end@'
