-- Rows of @table@ left after the '@action@' entry requests; nothing cascades.
SELECT * FROM @table@ t
WHERE NOT EXISTS (
    SELECT 1 FROM entry_requests r WHERE r.action = '@action@' AND r.@request_col@ = t.id)
