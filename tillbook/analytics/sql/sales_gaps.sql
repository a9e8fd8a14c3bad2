SELECT store, dept, date AS last_before,
       lead(date) OVER (PARTITION BY store, dept ORDER BY date) AS first_after,
       ((first_after - date) // 7 - 1)::INT AS missing_weeks
FROM raw_sales
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
QUALIFY first_after - date >= 14
