WITH weeks AS (FROM ${store_week} WHERE weekly_sales IS NOT NULL)
SELECT w.store_id, w.sales_year, count(*) AS weeks,
       sum(w.weekly_sales)::DECIMAL(28, 2) AS total_sales,
       sum(p.weekly_sales)::DECIMAL(28, 2) AS prior_sales,
       if(prior_sales > 0, total_sales::DOUBLE / prior_sales, NULL) AS growth_ratio
FROM weeks w JOIN weeks p ON p.store_id = w.store_id AND p.store_date = w.store_date - 364
GROUP BY w.store_id, w.sales_year
