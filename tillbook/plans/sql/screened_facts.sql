SELECT store AS store_id, dept AS dept_id, strftime(date, '%Y%m%d')::BIGINT AS date_id,
       size AS store_size, weekly_sales AS store_weekly_sales, fuel_price,
       temperature AS store_temperature, unemployment, cpi, COLUMNS('markdown')
FROM ${screened_sales} s
LEFT JOIN ${screened_features} f USING (store, date)
LEFT JOIN ${screened_stores} t USING (store)
