SELECT store_date, sum(store_weekly_sales)::DOUBLE AS total_sales
FROM ${fact_current}
GROUP BY ALL ORDER BY ALL
