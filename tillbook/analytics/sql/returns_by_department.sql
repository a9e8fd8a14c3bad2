SELECT dept_id, sales_year, count(*) AS facts,
       count(*) FILTER (store_weekly_sales < 0) AS negative_facts,
       sum(greatest(store_weekly_sales, 0))::DECIMAL(28, 2) AS gross_sales,
       sum(greatest(-store_weekly_sales, 0))::DECIMAL(28, 2) AS returned,
       returned::DOUBLE / nullif(gross_sales, 0) AS return_rate
FROM ${fact_current}
WHERE store_weekly_sales IS NOT NULL
GROUP BY dept_id, sales_year
