WITH winners AS (
    SELECT * FROM store_feed
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY updated_at DESC, message_id DESC) = 1
)
SELECT store_id, dept_id,
       if(store IS NULL, d.store_type, upper(replace(trim(type, ' '), 'ß', 'SS'))) AS store_type,
       if(store IS NULL, d.store_size, size) AS store_size, insert_date,
       updated_at AS source_updated_at
FROM mart_store_dim d LEFT JOIN winners ON store = store_id
