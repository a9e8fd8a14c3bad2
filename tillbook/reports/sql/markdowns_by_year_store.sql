SELECT sales_year, store_id, sum(COLUMNS('markdown'))::DOUBLE
FROM ${store_week}
GROUP BY ALL ORDER BY ALL
