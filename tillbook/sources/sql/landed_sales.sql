-- The well-formed lines of sales files: every field that is not null converts to its type.
SELECT * EXCLUDE (f) FROM (
    SELECT file_name, f,
           try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS store,
           try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS dept,
           try_cast(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           try_cast(regexp_extract(f[4], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS weekly_sales,
           CASE lower(f[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isholiday
    FROM ${landed_fields} WHERE kind = 'sales' AND len(f) = 5
)
WHERE list_count(f)
    = list_count([store::TEXT, dept::TEXT, date::TEXT, weekly_sales::TEXT, isholiday::TEXT])
