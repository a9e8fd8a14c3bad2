SELECT cpi, sum(weekly_sales)::DOUBLE AS total_sales
FROM ${store_week}
WHERE cpi IS NOT NULL
GROUP BY ALL ORDER BY ALL
