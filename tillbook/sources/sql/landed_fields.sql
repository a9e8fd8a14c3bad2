-- The data lines of accepted files that are valid CSV, as lists of unquoted fields.
WITH lines AS (
    SELECT file_name, kind,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM landing_lines JOIN ${landed_files} USING (file_name)
    WHERE accepted AND line_no <> 1
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
      AND NOT regexp_matches(line_text, '[\r\n]')
)
SELECT file_name, kind,
       [nullif(nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ''), 'NA') FOR x IN raw] AS f
FROM lines
