SELECT *, sales_month = max(sales_month) OVER (PARTITION BY store_type) AS is_last
FROM (
    SELECT store_type, sales_month, strftime(store_date, '%b') AS month_name,
           sum(weekly_sales)::DOUBLE AS total_sales
    FROM ${store_week} GROUP BY ALL
)
ORDER BY store_type NULLS LAST, sales_month
