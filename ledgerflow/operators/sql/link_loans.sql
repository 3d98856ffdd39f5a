-- Loans with @loan_cols@ after the accepted '@kind@' requests: one existing target, every
-- named loan existing and dated on the target's date, no loan named by two requests.
WITH req AS (SELECT DISTINCT * FROM link_requests WHERE kind = '@kind@'),
targets AS (SELECT @target_select@),
per_request AS (
    SELECT request_id, count(DISTINCT (@target_cols@)) AS n_targets,
           @target_any@,
           bool_or(loan_id IS NULL) AS missing_loan
    FROM req GROUP BY request_id
),
claims AS (SELECT loan_id, count(DISTINCT request_id) AS n FROM req WHERE loan_id IS NOT NULL GROUP BY loan_id),
pairs AS (SELECT DISTINCT request_id, loan_id FROM req WHERE loan_id IS NOT NULL),
checked AS (
    SELECT p.request_id,
           bool_and(c.n = 1) AS unshared,
           bool_and(l.id IS NOT NULL) AS loans_found,
           bool_and(l.tx_date IS NOT DISTINCT FROM t.target_date AND l.tx_date IS NOT NULL) AS same_date
    FROM pairs p
    JOIN claims c USING (loan_id)
    LEFT JOIN loans l ON l.id = p.loan_id
    JOIN per_request r USING (request_id)
    LEFT JOIN targets t ON @target_join@
    GROUP BY p.request_id
),
accepted AS (
    SELECT r.* FROM per_request r JOIN checked k USING (request_id)
    JOIN targets t ON @target_join@
    WHERE r.n_targets = 1 AND NOT r.missing_loan AND k.unshared AND k.loans_found AND k.same_date
      AND t.usable
),
updates AS (SELECT p.loan_id, @update_cols@ FROM pairs p JOIN accepted a USING (request_id))
SELECT l.id, @final_cols@
FROM loans l LEFT JOIN updates u ON u.loan_id = l.id
