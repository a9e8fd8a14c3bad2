WITH cells AS ${cells},
holidays AS (
    SELECT h.store_id, h.dept_id, h.store_date, h.weekly_sales, avg(o.weekly_sales) AS baseline
    FROM cells h JOIN cells o USING (store_id, dept_id)
    WHERE h.is_holiday AND NOT o.is_holiday AND abs(o.store_date - h.store_date) <= 28
    GROUP BY ALL
)
SELECT dept_id, store_date, count(*) AS stores, sum(weekly_sales)::DECIMAL(28, 2) AS holiday_sales,
       sum(baseline)::DOUBLE AS baseline_sales,
       if(baseline_sales > 0, holiday_sales / baseline_sales, NULL) AS lift
FROM holidays
GROUP BY dept_id, store_date
