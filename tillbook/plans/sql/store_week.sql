SELECT store_id, store_date, sales_year, sales_month, week_of_year,
       max(COLUMNS('isholiday|store_type|store_size')),
       sum(store_weekly_sales)::DECIMAL(28, 2) AS weekly_sales,
       max(store_temperature) AS temperature, max(fuel_price) AS fuel_price, max(cpi) AS cpi,
       max(unemployment) AS unemployment, max(COLUMNS('markdown'))
FROM ${fact_current}
GROUP BY ALL
