SELECT store_type, store_id, 'Store ' || store_id AS label, total::DOUBLE AS total_sales,
       row_number() OVER (PARTITION BY store_type ORDER BY total DESC NULLS LAST, store_id)
           AS rank_in_type
FROM (SELECT store_type, store_id, sum(weekly_sales) AS total FROM ${store_week} GROUP BY ALL)
ORDER BY store_type NULLS LAST, rank_in_type
