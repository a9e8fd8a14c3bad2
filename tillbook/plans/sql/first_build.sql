SELECT store_id, dept_id, date_id, store_date, year(store_date)::INT AS sales_year,
       month(store_date)::INT AS sales_month, week(store_date)::INT AS week_of_year, isholiday,
       type AS store_type, f.* EXCLUDE (store_id, dept_id, date_id)
FROM ${screened_facts} f
JOIN ${screened_weeks} w USING (date_id)
LEFT JOIN ${screened_stores} t ON t.store = f.store_id
