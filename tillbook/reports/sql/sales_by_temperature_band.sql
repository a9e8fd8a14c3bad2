SELECT sales_year, least(greatest(10 * floor(temperature / 10), 0), 100)::INT AS band_key,
       CASE band_key WHEN 0 THEN 'Below 10°F' WHEN 100 THEN '100°F+'
            ELSE format('{}–{}°F', band_key, band_key + 9) END AS band,
       sum(weekly_sales)::DOUBLE AS total_sales
FROM ${store_week}
WHERE temperature IS NOT NULL
GROUP BY ALL ORDER BY ALL
