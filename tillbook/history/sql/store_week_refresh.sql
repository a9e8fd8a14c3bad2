WITH versions AS (
    SELECT *, vrsn_end_date = TIMESTAMP '9999-12-31' AS is_new,
           vrsn_start_date <= TIMESTAMP '2022-08-15' AND vrsn_end_date > TIMESTAMP '2022-08-15'
               AS is_old
    FROM mart_fact_history
),
weeks AS (
    SELECT store_id, date_id, nullif(count(*) FILTER (is_old), 0) AS old_rows,
           (sum(store_weekly_sales) FILTER (is_old))::DECIMAL(28, 2) AS old_sales,
           nullif(count(*) FILTER (is_new), 0) AS new_rows,
           (sum(store_weekly_sales) FILTER (is_new))::DECIMAL(28, 2) AS new_sales
    FROM versions GROUP BY ALL
)
SELECT store_id, date_id,
       CASE WHEN old_rows IS NULL THEN 'insert' WHEN new_rows IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_rows, old_sales, new_rows, new_sales
FROM weeks
WHERE old_rows IS DISTINCT FROM new_rows OR old_sales IS DISTINCT FROM new_sales
