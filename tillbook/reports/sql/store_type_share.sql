SELECT store_type, 'Type ' || store_type AS label, sum(weekly_sales)::DOUBLE AS total_sales,
       sum(weekly_sales)::DOUBLE / nullif(sum(sum(weekly_sales)) OVER (), 0) AS share
FROM (VALUES ('A'), ('B'), ('C')) types(store_type) LEFT JOIN ${store_week} USING (store_type)
GROUP BY store_type
