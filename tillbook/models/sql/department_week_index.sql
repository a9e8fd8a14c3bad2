WITH RECURSIVE fitted AS (
    SELECT store_id, dept_id, store_date, weekly_sales::DOUBLE AS sales, 1::DOUBLE AS factor,
           0 AS iteration
    FROM ${cells} WHERE weekly_sales > 0
    UNION ALL
    SELECT store_id, dept_id, store_date, sales,
           sum(sales) OVER (PARTITION BY dept_id, store_date)
               / sum(level) OVER (PARTITION BY dept_id, store_date),
           iteration + 1
    FROM (
        SELECT *, sum(sales) OVER (PARTITION BY store_id, dept_id)
                      / sum(factor) OVER (PARTITION BY store_id, dept_id) AS level
        FROM fitted WHERE iteration < 10
    )
)
SELECT dept_id, store_date, count(*) AS stores,
       max(factor) / avg(max(factor)) OVER (PARTITION BY dept_id) AS week_index
FROM fitted
WHERE iteration = 10
GROUP BY dept_id, store_date
