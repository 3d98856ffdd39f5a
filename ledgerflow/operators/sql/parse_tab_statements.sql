-- Every non-blank line of the *.TAB landing files, typed, with ok when it fits the layout.
WITH items AS (
    SELECT file_path, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM tab_files
    WHERE regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^.*\.TAB$')
),
numbered AS (
    SELECT file_path, i AS line_no, lines[i] AS line
    FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS i FROM items)
),
fields AS (
    SELECT file_path, line_no, string_split(line, chr(9)) AS f
    FROM numbered WHERE NOT regexp_matches(line, '^[ \t\n\r\f\x0B]*$')
)
SELECT file_path,
       CAST(line_no AS BIGINT) AS line_no,
       f[1] AS account,
       f[2] AS currency,
       CASE WHEN regexp_matches(f[3], '^[0-9]{8}$') THEN CAST(try_strptime(f[3], '%Y%m%d') AS DATE) END AS tx_date,
       CASE WHEN regexp_matches(f[4], '^-?[0-9]+,[0-9]{2}$') THEN TRY_CAST(replace(f[4], ',', '.') AS DECIMAL(18, 2)) END AS start_balance,
       CASE WHEN regexp_matches(f[5], '^-?[0-9]+,[0-9]{2}$') THEN TRY_CAST(replace(f[5], ',', '.') AS DECIMAL(18, 2)) END AS end_balance,
       CASE WHEN regexp_matches(f[7], '^-?[0-9]+,[0-9]{2}$') THEN TRY_CAST(replace(f[7], ',', '.') AS DECIMAL(18, 2)) END AS tx_amount,
       NULLIF(f[8], '') AS description,
       COALESCE(len(f) = 8
           AND regexp_matches(f[3], '^[0-9]{8}$') AND try_strptime(f[3], '%Y%m%d') IS NOT NULL
           AND regexp_matches(f[4], '^-?[0-9]+,[0-9]{2}$')
           AND regexp_matches(f[5], '^-?[0-9]+,[0-9]{2}$')
           AND regexp_matches(f[7], '^-?[0-9]+,[0-9]{2}$'), false) AS ok
FROM fields
