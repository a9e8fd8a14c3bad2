-- Within a stretch of equal versions, the two row numbers differ by a constant.
WITH numbered AS (
    SELECT * EXCLUDE (insert_date, update_date),
           row_number() OVER (PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date)
           - row_number() OVER (
               PARTITION BY store_id, dept_id, date_id, store_size, store_weekly_sales, fuel_price,
                   store_temperature, unemployment, cpi,
                   markdown1, markdown2, markdown3, markdown4, markdown5
               ORDER BY vrsn_start_date
           ) AS stretch
    FROM mart_fact_history
),
merged AS (
    SELECT * EXCLUDE (vrsn_start_date, vrsn_end_date), min(vrsn_start_date) AS starts,
           arg_max(vrsn_end_date, vrsn_start_date) AS ends, count(*) AS merged_versions
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (stretch, starts, ends, merged_versions), starts AS vrsn_start_date,
       strftime(
           lead(starts, 1, ends) OVER (PARTITION BY store_id, dept_id, date_id ORDER BY starts),
           '%Y-%m-%d %H:%M:%S'
       ) AS vrsn_end_date,
       merged_versions
FROM merged
