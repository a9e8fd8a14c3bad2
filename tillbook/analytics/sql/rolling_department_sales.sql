SELECT store_id, dept_id, store_date, weekly_sales,
       max(weekly_sales) OVER (series RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)
           AS prior_week_sales,
       (avg(weekly_sales) OVER (series RANGE 27 PRECEDING))::DOUBLE AS avg_4_weeks,
       (sum(weekly_sales) OVER (series RANGE 90 PRECEDING))::DECIMAL(28, 2) AS sum_13_weeks,
       (sum(weekly_sales) OVER (
           PARTITION BY store_id, dept_id, year(store_date) ORDER BY store_date
       ))::DECIMAL(28, 2) AS year_to_date
FROM ${cells}
WINDOW series AS (PARTITION BY store_id, dept_id ORDER BY store_date - DATE '1970-01-01')
