WITH versions AS (
    SELECT *, min(vrsn_start_date) OVER (PARTITION BY date_id) AS first_loaded,
           vrsn_start_date = min(vrsn_start_date) OVER fact AS is_first,
           count(DISTINCT [store_weekly_sales]) OVER fact AS amounts
    FROM mart_fact_history
    WINDOW fact AS (PARTITION BY store_id, dept_id, date_id)
)
SELECT date_id, first_loaded, count(*) FILTER (is_first) AS fact_keys,
       count(*) FILTER (is_first AND vrsn_start_date > first_loaded) AS late_keys,
       count(*) FILTER (is_first AND amounts > 1) AS revised_keys,
       (sum(store_weekly_sales) FILTER (vrsn_start_date = first_loaded))::DECIMAL(28, 2)
           AS first_sales,
       (sum(store_weekly_sales) FILTER (vrsn_end_date = TIMESTAMP '9999-12-31'))::DECIMAL(28, 2)
           AS current_sales
FROM versions
GROUP BY date_id, first_loaded
