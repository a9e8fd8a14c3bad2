SELECT store AS store_id, dept AS dept_id, type AS store_type, size AS store_size
FROM raw_sales LEFT JOIN ${screened_stores} USING (store)
WHERE store IS NOT NULL AND dept IS NOT NULL
EXCEPT
SELECT store_id, dept_id, store_type, store_size FROM mart_store_dim
