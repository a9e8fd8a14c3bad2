WITH departments AS (
    SELECT store_id, sales_year, dept_id, sum(store_weekly_sales)::DECIMAL(28, 2) AS total_sales,
           sum(total_sales) OVER (PARTITION BY store_id, sales_year) AS store_sales
    FROM ${fact_current}
    WHERE store_weekly_sales IS NOT NULL
    GROUP BY store_id, sales_year, dept_id
)
SELECT store_id, sales_year,
       (row_number() OVER (
           PARTITION BY store_id, sales_year ORDER BY total_sales DESC, dept_id
       ))::INT AS dept_rank,
       dept_id, total_sales, if(store_sales > 0, total_sales::DOUBLE / store_sales, NULL) AS share
FROM departments
QUALIFY dept_rank <= 5
