SELECT store_id AS store, store_type AS type, store_size AS size
FROM (SELECT DISTINCT * FROM ${stg_stores} WHERE store_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY store_id) = 1
