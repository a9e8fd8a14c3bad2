SELECT store_id, dept_id, date_id, store_date, year(store_date)::INT AS sales_year,
       month(store_date)::INT AS sales_month, week(store_date)::INT AS week_of_year, isholiday,
       store_type, h.store_size, store_weekly_sales, fuel_price, store_temperature, unemployment,
       cpi, COLUMNS('markdown')
FROM mart_fact_history h
JOIN mart_date_dim USING (date_id)
JOIN mart_store_dim USING (store_id, dept_id)
WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
