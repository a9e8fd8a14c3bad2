WITH keys AS (
    SELECT store_id,
           arg_max(coalesce(store_weekly_sales, 0), vrsn_start_date) FILTER (
               vrsn_start_date <= TIMESTAMP '2022-03-01' AND vrsn_end_date > TIMESTAMP '2022-03-01'
           ) AS earlier,
           arg_max(coalesce(store_weekly_sales, 0), vrsn_start_date) FILTER (
               vrsn_start_date <= TIMESTAMP '2022-09-01' AND vrsn_end_date > TIMESTAMP '2022-09-01'
           ) AS later
    FROM mart_fact_history
    GROUP BY store_id, dept_id, date_id
)
SELECT store_id, coalesce(sum(earlier), 0)::DECIMAL(28, 2) AS sales_before,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(28, 2) AS added,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(28, 2) AS removed,
       coalesce(sum(later::DECIMAL(28, 2) - earlier), 0)::DECIMAL(28, 2) AS restated,
       count(*) FILTER (later <> earlier) AS restated_keys,
       coalesce(sum(later), 0)::DECIMAL(28, 2) AS sales_after
FROM keys
WHERE coalesce(earlier, later) IS NOT NULL
GROUP BY store_id
