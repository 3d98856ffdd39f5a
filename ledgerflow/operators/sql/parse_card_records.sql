SELECT statement_file_name, delivered_at, statement_id_in_file, card_number, tx_amount, country_code,
       tx_date, descriptions, exchange_rate, foreign_amount, foreign_currency, ok
FROM parsed
