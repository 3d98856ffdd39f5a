-- Every ledger row with @column@ after the pending '@field@' requests: exact copies count
-- once, a request needs an existing target and a valid value, the highest request_id wins.
WITH req AS (SELECT DISTINCT * FROM annotation_requests WHERE field = '@field@'),
judged AS (
    SELECT r.*,
           CASE r.ledger
               WHEN 'debit' THEN EXISTS (SELECT 1 FROM debit_transactions d WHERE d.id = r.debit_id)
               WHEN 'manual' THEN EXISTS (SELECT 1 FROM manual_transactions m WHERE m.id = r.manual_id)
               WHEN 'card' THEN EXISTS (
                   SELECT 1 FROM credit_card_transactions c
                   WHERE c.statement_file_name = r.statement_file_name
                     AND c.statement_id_in_file = r.statement_id_in_file)
               ELSE false END AS found
    FROM req r
),
accepted AS (SELECT * FROM judged WHERE found AND (@valid@)),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY ledger,
                     CASE ledger WHEN 'debit' THEN debit_id WHEN 'manual' THEN manual_id END,
                     CASE WHEN ledger = 'card' THEN statement_file_name END,
                     CASE WHEN ledger = 'card' THEN statement_id_in_file END
        ORDER BY request_id DESC) = 1
)
SELECT 'debit' AS ledger, d.id, CAST(NULL AS VARCHAR) AS statement_file_name,
       CAST(NULL AS BIGINT) AS statement_id_in_file,
       CASE WHEN w.request_id IS NOT NULL THEN w.@value@ ELSE d.@column@ END AS @column@
FROM debit_transactions d LEFT JOIN winners w ON w.ledger = 'debit' AND w.debit_id = d.id
UNION ALL
SELECT 'manual', m.id, NULL, NULL,
       CASE WHEN w.request_id IS NOT NULL THEN w.@value@ ELSE m.@column@ END
FROM manual_transactions m LEFT JOIN winners w ON w.ledger = 'manual' AND w.manual_id = m.id
UNION ALL
SELECT 'card', NULL, c.statement_file_name, c.statement_id_in_file,
       CASE WHEN w.request_id IS NOT NULL THEN w.@value@ ELSE c.@column@ END
FROM credit_card_transactions c LEFT JOIN winners w
  ON w.ledger = 'card' AND w.statement_file_name = c.statement_file_name
 AND w.statement_id_in_file = c.statement_id_in_file
