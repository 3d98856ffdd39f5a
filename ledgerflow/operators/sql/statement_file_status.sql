, tab_items AS (
    SELECT file_path, delivered_at,
           string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM tab_files
    WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^.*\.TAB$')
),
tab_fields AS (
    SELECT file_path, delivered_at, string_split(lines[i], chr(9)) AS f
    FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS i FROM tab_items)
    WHERE NOT regexp_matches(lines[i], '^[ \t\n\r\f\x0B]*$')
),
tab_status AS (
    SELECT t.file_path, t.delivered_at,
           CAST(count(f.f) AS BIGINT) AS entries,
           COALESCE(bool_and(len(f.f) = 8
               AND regexp_matches(f.f[3], '^[0-9]{8}$') AND try_strptime(f.f[3], '%Y%m%d') IS NOT NULL
               AND regexp_matches(f.f[4], '^-?[0-9]+,[0-9]{2}$')
               AND regexp_matches(f.f[5], '^-?[0-9]+,[0-9]{2}$')
               AND regexp_matches(f.f[7], '^-?[0-9]+,[0-9]{2}$')) FILTER (WHERE f.f IS NOT NULL), true) AS accepted
    FROM tab_items t LEFT JOIN tab_fields f ON f.file_path = t.file_path AND f.delivered_at = t.delivered_at
    GROUP BY t.file_path, t.delivered_at
),
mt940_status AS (
    SELECT f.file_path, m.delivered_at, CAST(f.entries AS BIGINT) AS entries,
           CASE WHEN NOT f.parsed THEN 'unreadable'
                WHEN f.entries = 0 THEN 'no_transactions'
                WHEN f.opening + (SELECT SUM(e.tx_amount) FROM entry_dates e WHERE e.file_path = f.file_path)
                     <> f.declared_closing THEN 'balance_mismatch' END AS reason
    FROM files f JOIN mt940_files m USING (file_path)
),
card_status AS (
    SELECT i.statement_file_name AS file_path, i.delivered_at,
           CAST(COALESCE(len(i.transactions), 0) AS BIGINT) AS entries,
           NOT EXISTS (SELECT 1 FROM parsed p WHERE p.item = i.item AND NOT p.ok) AS accepted
    FROM card_items i
)
SELECT 'tab' AS format, file_path, delivered_at, entries, accepted,
       CASE WHEN NOT accepted THEN 'bad_line' END AS reason
FROM tab_status
UNION ALL
SELECT 'mt940', file_path, delivered_at, entries, reason IS NULL, reason FROM mt940_status
UNION ALL
SELECT 'card', file_path, delivered_at, entries, accepted, CASE WHEN NOT accepted THEN 'bad_field' END
FROM card_status
