-- Entries of every readable *.sta statement with running balances; shared head of
-- the MT940 queries below. Tags start a line as :NN: or :NNX:.
WITH items AS (
    SELECT file_path,
           string_split(regexp_replace(replace(content, chr(13) || chr(10), chr(10)),
                                       '\n(:[0-9]{2}[A-Z]?:)', chr(1) || '\1', 'g'), chr(1)) AS blocks
    FROM mt940_files
    WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^.*\.sta$')
),
tags AS (
    SELECT file_path, i,
           regexp_extract(blocks[i], '^:([0-9]{2}[A-Z]?):', 1) AS tag,
           regexp_replace(regexp_replace(blocks[i], '^:[0-9]{2}[A-Z]?:', ''), '\n+$', '') AS value
    FROM (SELECT *, unnest(range(1, len(blocks) + 1)) AS i FROM items)
),
headers AS (
    SELECT file_path,
           arg_min(value, i) FILTER (WHERE tag = '20') AS reference,
           arg_min(value, i) FILTER (WHERE tag = '25') AS account_id,
           arg_min(value, i) FILTER (WHERE tag = '60F') AS opening_text,
           arg_min(value, i) FILTER (WHERE tag = '62F') AS closing_text
    FROM tags GROUP BY file_path
),
balances AS (
    SELECT *,
           CASE WHEN regexp_matches(opening_text, '^[CD][0-9]{6}[A-Z]{3}[0-9]+,[0-9]{0,2}$') THEN
               (CASE WHEN opening_text[1] = 'D' THEN -1 ELSE 1 END)
               * TRY_CAST(regexp_extract(opening_text, '([0-9]+),', 1) || '.' || rpad(regexp_extract(opening_text, ',([0-9]{0,2})$', 1), 2, '0') AS DECIMAL(18, 2))
           END AS opening,
           CASE WHEN regexp_matches(opening_text, '^[CD][0-9]{6}[A-Z]{3}[0-9]+,[0-9]{0,2}$') THEN substr(opening_text, 8, 3) END AS currency,
           CASE WHEN regexp_matches(closing_text, '^[CD][0-9]{6}[A-Z]{3}[0-9]+,[0-9]{0,2}$') THEN
               (CASE WHEN closing_text[1] = 'D' THEN -1 ELSE 1 END)
               * TRY_CAST(regexp_extract(closing_text, '([0-9]+),', 1) || '.' || rpad(regexp_extract(closing_text, ',([0-9]{0,2})$', 1), 2, '0') AS DECIMAL(18, 2))
           END AS declared_closing
    FROM headers
),
raw_entries AS (
    SELECT t.file_path, t.i,
           split_part(t.value, chr(10), 1) AS line,
           n.tag AS next_tag, n.value AS next_value
    FROM tags t LEFT JOIN tags n ON n.file_path = t.file_path AND n.i = t.i + 1
    WHERE t.tag = '61'
),
entry_parts AS (
    SELECT file_path, i, next_tag, next_value,
           regexp_matches(line, '^[0-9]{6}([0-9]{4})?[CD][A-Z]?[0-9]+,[0-9]{0,2}([^0-9].*)?$') AS matched,
           regexp_extract(line, '^([0-9]{6})', 1) AS value_text,
           regexp_extract(line, '^[0-9]{6}([0-9]{4})?[CD]', 1) AS mmdd,
           regexp_extract(line, '^[0-9]{6}(?:[0-9]{4})?([CD])', 1) AS mark,
           regexp_extract(line, '^[0-9]{6}(?:[0-9]{4})?[CD][A-Z]?([0-9]+),', 1) AS whole,
           regexp_extract(line, '^[0-9]{6}(?:[0-9]{4})?[CD][A-Z]?[0-9]+,([0-9]{0,2})', 1) AS cents
    FROM raw_entries
),
entry_values AS (
    SELECT *,
           CASE WHEN matched THEN CAST(try_strptime('20' || value_text, '%Y%m%d') AS DATE) END AS value_date,
           CASE WHEN matched THEN (CASE WHEN mark LIKE '%D' THEN -1 ELSE 1 END)
                * TRY_CAST(whole || '.' || rpad(cents, 2, '0') AS DECIMAL(18, 2)) END AS tx_amount
    FROM entry_parts
),
entry_dates AS (
    SELECT *,
           CASE WHEN mmdd = '' THEN value_date ELSE (
               SELECT c FROM (
                   SELECT CAST(try_strptime(CAST(year(value_date) + k AS VARCHAR) || mmdd, '%Y%m%d') AS DATE) AS c, k
                   FROM (VALUES (0), (-1), (1)) AS y(k)
               ) WHERE c IS NOT NULL ORDER BY abs(date_diff('day', value_date, c)), CASE k WHEN 0 THEN 0 WHEN -1 THEN 1 ELSE 2 END LIMIT 1)
           END AS tx_date
    FROM entry_values
),
files AS (
    SELECT b.*,
           b.reference IS NOT NULL AND b.account_id IS NOT NULL AND b.opening IS NOT NULL
               AND b.declared_closing IS NOT NULL
               AND NOT EXISTS (
                   SELECT 1 FROM entry_dates e WHERE e.file_path = b.file_path
                     AND (NOT e.matched OR e.value_date IS NULL OR e.tx_date IS NULL OR e.tx_amount IS NULL)) AS parsed,
           (SELECT count(*) FROM entry_dates e WHERE e.file_path = b.file_path) AS entries
    FROM balances b
),
entries AS (
    SELECT e.file_path,
           CAST(row_number() OVER (PARTITION BY e.file_path ORDER BY e.i) AS BIGINT) AS entry_no,
           f.account_id || ':' || f.reference AS account, f.currency, e.value_date, e.tx_date, e.tx_amount,
           CASE WHEN e.next_tag = '86' THEN NULLIF(e.next_value, '') END AS description,
           CAST(f.opening + SUM(e.tx_amount) OVER (PARTITION BY e.file_path ORDER BY e.i) - e.tx_amount AS DECIMAL(18, 2)) AS start_balance,
           CAST(f.opening + SUM(e.tx_amount) OVER (PARTITION BY e.file_path ORDER BY e.i) AS DECIMAL(18, 2)) AS end_balance
    FROM entry_dates e JOIN files f USING (file_path)
    WHERE f.parsed
)
