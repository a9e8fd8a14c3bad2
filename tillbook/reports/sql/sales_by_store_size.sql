SELECT store_id, store_type, store_size, sum(weekly_sales)::DOUBLE AS total_sales
FROM ${store_week}
GROUP BY ALL ORDER BY store_size NULLS LAST, store_id, store_type NULLS LAST
