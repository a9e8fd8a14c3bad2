SELECT store_id, f.dept_id, store_date, f.isholiday,
       f.store_weekly_sales::DOUBLE AS store_weekly_sales, f.markdown1::DOUBLE AS markdown1,
       w.store_type, w.weekly_sales::DOUBLE AS weekly_sales
FROM ${fact_current} f JOIN ${store_week} w USING (store_id, store_date)
