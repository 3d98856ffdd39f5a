SELECT l.statement_file_name, l.statement_id_in_file,
       CASE WHEN EXISTS (
           SELECT 1 FROM credit_card_transactions c
           WHERE c.statement_file_name = l.statement_file_name AND c.statement_id_in_file = l.statement_id_in_file)
       THEN 'update' ELSE 'insert' END AS change,
       l.tx_amount
FROM latest l
