-- Card rows with their repayment link after the accepted card_repayment requests.
WITH req AS (SELECT DISTINCT * FROM link_requests WHERE kind = 'card_repayment'),
per_request AS (
    SELECT request_id,
           count(DISTINCT (statement_file_name, statement_id_in_file, debit_id)) AS targets,
           any_value(statement_file_name) AS statement_file_name,
           any_value(statement_id_in_file) AS statement_id_in_file,
           any_value(debit_id) AS debit_id
    FROM req GROUP BY request_id
),
claims AS (
    SELECT statement_file_name, statement_id_in_file, count(DISTINCT request_id) AS n
    FROM req WHERE statement_file_name IS NOT NULL AND statement_id_in_file IS NOT NULL
    GROUP BY ALL
),
accepted AS (
    SELECT p.* FROM per_request p
    JOIN claims k USING (statement_file_name, statement_id_in_file)
    JOIN credit_card_transactions c USING (statement_file_name, statement_id_in_file)
    JOIN debit_transactions d ON d.id = p.debit_id
    WHERE p.targets = 1 AND k.n = 1 AND c.direct_debit_link IS NULL
      AND contains(lower(d.description), 'int card services')
      AND d.tx_amount + c.tx_amount = 0
)
SELECT c.statement_file_name, c.statement_id_in_file, COALESCE(a.debit_id, c.direct_debit_link) AS direct_debit_link
FROM credit_card_transactions c LEFT JOIN accepted a USING (statement_file_name, statement_id_in_file)
