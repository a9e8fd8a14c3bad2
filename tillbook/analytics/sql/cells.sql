-- The sales of each store, department and week that has an amount.
SELECT store_id, dept_id, store_date, sum(store_weekly_sales)::DECIMAL(28, 2) AS weekly_sales,
       bool_or(isholiday IN ${holiday_spellings}) AS is_holiday
FROM ${fact_current}
WHERE store_weekly_sales IS NOT NULL
GROUP BY store_id, dept_id, store_date
