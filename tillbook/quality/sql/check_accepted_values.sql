SELECT model, bad_value, count(*) AS row_count
FROM (
    SELECT 'stg_stores' AS model, store_type AS bad_value FROM ${stg_stores}
    WHERE store_type NOT IN ('A', 'B', 'C')
    UNION ALL
    SELECT 'store_dim', store_type FROM mart_store_dim WHERE store_type NOT IN ('A', 'B', 'C')
    UNION ALL
    SELECT 'date_dim', isholiday FROM mart_date_dim WHERE isholiday NOT IN ('Y', 'N')
)
GROUP BY ALL
