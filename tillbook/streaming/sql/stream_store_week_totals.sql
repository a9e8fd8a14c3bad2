SELECT store AS store_id, date AS store_date,
       (SELECT max(store_type) FROM mart_store_dim d WHERE d.store_id = store) AS store_type,
       count(*) AS departments, sum(weekly_sales)::DECIMAL(28, 2) AS weekly_sales
FROM ${winning_sales}
GROUP BY store, date
