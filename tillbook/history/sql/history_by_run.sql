WITH versions AS (
    SELECT vrsn_start_date AS starts, vrsn_end_date AS ends, store_weekly_sales AS amount,
           starts = min(starts) OVER (PARTITION BY store_id, dept_id, date_id) AS is_first
    FROM mart_fact_history
)
SELECT run_time, count(*) FILTER (starts = run_time) AS opened,
       count(*) FILTER (starts = run_time AND is_first) AS new_keys,
       count(*) FILTER (ends = run_time) AS closed,
       count(*) FILTER (starts <= run_time) AS total_rows,
       count(*) FILTER (starts <= run_time AND ends > run_time) AS valid_rows,
       coalesce(sum(amount) FILTER (starts <= run_time AND ends > run_time), 0)::DECIMAL(28, 2)
           AS valid_sales
FROM (SELECT DISTINCT starts AS run_time FROM versions), versions
GROUP BY run_time
