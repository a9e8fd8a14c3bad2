SELECT DISTINCT message_id, store AS store_id, dept AS dept_id, date AS store_date, weekly_sales,
       isholiday AS is_holiday, updated_at, received_at > updated_at + INTERVAL 24 HOURS AS is_late
FROM sales_feed
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
