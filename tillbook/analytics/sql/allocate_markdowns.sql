WITH sellers AS (
    SELECT store_id, dept_id, store_date, c.weekly_sales AS dept_sales,
           (dept_sales * 100)::HUGEINT AS weight,
           (list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]) * 100)::HUGEINT
               AS spend
    FROM ${cells} c JOIN ${store_week} w USING (store_id, store_date)
    WHERE dept_sales > 0 AND spend IS NOT NULL
),
floored AS (
    SELECT *, abs(spend) * weight // sum(weight) OVER week AS cents,
           abs(spend) * weight % sum(weight) OVER week AS remainder
    FROM sellers
    WINDOW week AS (PARTITION BY store_id, store_date)
)
SELECT store_id, dept_id, store_date, dept_sales,
       (0.01 * sign(spend) * (cents + (
           row_number() OVER (week ORDER BY remainder DESC, dept_id)
           <= abs(spend) - sum(cents) OVER week
       )::INT))::DECIMAL(28, 2) AS allocated
FROM floored
WINDOW week AS (PARTITION BY store_id, store_date)
