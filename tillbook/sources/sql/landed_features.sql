-- The well-formed lines of features files: every field that is not null converts to its type.
SELECT * EXCLUDE (f) FROM (
    SELECT file_name, f,
           try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS store,
           try_cast(regexp_extract(f[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
           try_cast(regexp_extract(f[3], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(6, 2)) AS temperature,
           try_cast(regexp_extract(f[4], '^-?\d+(\.\d{1,3})?$') AS DECIMAL(6, 3)) AS fuel_price,
           try_cast(regexp_extract(f[5], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS markdown1,
           try_cast(regexp_extract(f[6], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS markdown2,
           try_cast(regexp_extract(f[7], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS markdown3,
           try_cast(regexp_extract(f[8], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS markdown4,
           try_cast(regexp_extract(f[9], '^-?\d+(\.\d{1,2})?$') AS DECIMAL(18, 2)) AS markdown5,
           try_cast(regexp_extract(f[10], '^-?\d+(\.\d{1,7})?$') AS DECIMAL(12, 7)) AS cpi,
           try_cast(regexp_extract(f[11], '^-?\d+(\.\d{1,3})?$') AS DECIMAL(6, 3)) AS unemployment,
           CASE lower(f[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isholiday
    FROM ${landed_fields} WHERE kind = 'features' AND len(f) = 12
)
WHERE list_count(f) = list_count([store::TEXT, date::TEXT, isholiday::TEXT]) + list_count([
    temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5,
    cpi, unemployment
])
