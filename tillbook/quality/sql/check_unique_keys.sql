SELECT * FROM (
    SELECT 'raw_sales' AS table_name, store, dept, date, count(*) AS row_count,
           count(DISTINCT raw_sales) AS variants
    FROM raw_sales GROUP BY store, dept, date
    UNION ALL
    SELECT 'raw_features', store, NULL, date, count(*), count(DISTINCT raw_features)
    FROM raw_features GROUP BY store, date
    UNION ALL
    SELECT 'raw_stores', store_id, NULL, NULL, count(*), count(DISTINCT stores)
    FROM ${stg_stores} stores WHERE store_id IS NOT NULL GROUP BY store_id
)
WHERE row_count > 1
