SELECT grouping(store_type, sales_year, isholiday)::INT AS rolled_up,
       store_type, sales_year, isholiday, count(DISTINCT store_id) AS stores,
       count(*) AS store_weeks, sum(weekly_sales)::DECIMAL(28, 2) AS total_sales,
       (sum(weekly_sales) FILTER (store_size > 0))::DOUBLE
           / sum(store_size) FILTER (store_size > 0 AND weekly_sales IS NOT NULL) AS sales_per_sqft
FROM ${store_week}
GROUP BY CUBE (store_type, sales_year, isholiday)
HAVING count(*) > 0
