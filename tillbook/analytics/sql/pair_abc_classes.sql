WITH ranked AS (
    SELECT store_id, dept_id, sum(store_weekly_sales)::DECIMAL(28, 2) AS total_sales,
           row_number() OVER best_first AS sales_rank, sum(total_sales) OVER best_first AS so_far,
           sum(total_sales) OVER () AS chain
    FROM ${fact_current}
    GROUP BY store_id, dept_id
    HAVING total_sales > 0
    WINDOW best_first AS (ORDER BY total_sales DESC, store_id, dept_id)
)
SELECT store_id, dept_id, total_sales, sales_rank, so_far::DOUBLE / chain AS cumulative_share,
       CASE WHEN so_far - total_sales < 0.80 * chain THEN 'A'
            WHEN so_far - total_sales < 0.95 * chain THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
