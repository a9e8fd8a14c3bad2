SELECT table_name, store_id, count(*) AS row_count
FROM (
    SELECT 'raw_sales' AS table_name, store AS store_id FROM raw_sales
    UNION ALL SELECT 'raw_features', store FROM raw_features
    UNION ALL SELECT 'mart_store_dim', store_id FROM mart_store_dim
) ANTI JOIN raw_stores ON store = store_id
WHERE store_id IS NOT NULL
GROUP BY ALL
