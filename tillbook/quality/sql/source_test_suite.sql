WITH stores AS ${stg_stores},
joined AS (
    SELECT store, dept, date, fuel_price, size
    FROM raw_sales LEFT JOIN raw_features USING (store, date) LEFT JOIN raw_stores USING (store)
),
results(model, test, failures) AS (
    SELECT 'stg_stores', 'unique', count(*)
    FROM (SELECT store_id FROM stores GROUP BY ALL HAVING count(store_id) > 1)
    UNION ALL SELECT 'stg_stores', 'null_store_id', count(*) - count(store_id) FROM stores
    UNION ALL SELECT 'stg_stores', 'null_store_type', count(*) - count(store_type) FROM stores
    UNION ALL SELECT 'stg_stores', 'null_store_size', count(*) - count(store_size) FROM stores
    UNION ALL SELECT 'stg_stores', 'accepted_type', count(DISTINCT store_type)
    FROM stores WHERE store_type NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'stg_sales', 'unique', count(*)
    FROM (SELECT store, dept, date FROM raw_sales GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_sales', 'null_store_id', count(*) - count(store) FROM raw_sales
    UNION ALL SELECT 'stg_sales', 'null_dept_id', count(*) - count(dept) FROM raw_sales
    UNION ALL SELECT 'stg_sales', 'null_store_date', count(*) - count(date) FROM raw_sales
    UNION ALL SELECT 'stg_sales', 'known_store', count(store)
    FROM raw_sales ANTI JOIN raw_stores USING (store)
    UNION ALL SELECT 'stg_features', 'unique', count(*)
    FROM (SELECT store, date FROM raw_features GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_features', 'null_store_id', count(*) - count(store) FROM raw_features
    UNION ALL SELECT 'stg_features', 'null_fuel_price', count(*) - count(fuel_price)
    FROM raw_features
    UNION ALL SELECT 'stg_features', 'known_store', count(store)
    FROM raw_features ANTI JOIN raw_stores USING (store)
    UNION ALL SELECT 'fact_source', 'unique', count(*)
    FROM (SELECT store, dept, date FROM joined GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fact_source', 'row_count', count(*) - (SELECT count(*) FROM raw_sales)
    FROM joined
    UNION ALL SELECT 'fact_source', 'null_fuel_price', count(*) - count(fuel_price) FROM joined
    UNION ALL SELECT 'fact_source', 'null_store_size', count(*) - count(size) FROM joined
    UNION ALL SELECT 'weeks', 'one_flag', count(*) FROM ${check_holiday_flag_weekly}
)
SELECT *, failures = 0 AS passed FROM results
