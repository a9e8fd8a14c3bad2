-- The well-formed lines of store files: every field that is not null converts to its type.
SELECT * EXCLUDE (f) FROM (
    SELECT file_name, f,
           try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS store,
           f[2] AS type,
           try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS INT) AS size
    FROM ${landed_fields} WHERE kind = 'stores' AND len(f) = 3
)
WHERE list_count(f) = list_count([store::TEXT, type, size::TEXT])
