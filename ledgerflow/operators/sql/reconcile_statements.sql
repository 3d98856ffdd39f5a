SELECT f.file_path, CAST(f.entries AS BIGINT) AS entries, f.opening,
       CAST(CASE WHEN f.entries > 0 THEN f.opening + (SELECT SUM(e.tx_amount) FROM entry_dates e WHERE e.file_path = f.file_path) END AS DECIMAL(28, 2)) AS computed_closing,
       f.declared_closing,
       COALESCE(f.entries > 0 AND f.opening + (SELECT SUM(e.tx_amount) FROM entry_dates e WHERE e.file_path = f.file_path) = f.declared_closing, false) AS ok
FROM files f WHERE f.parsed
