SELECT sales_year, (10 * floor(temperature / 10))::INT AS temp_band,
       sum(weekly_sales)::DOUBLE AS total_sales
FROM ${store_week}
WHERE temperature IS NOT NULL
GROUP BY ALL ORDER BY ALL
