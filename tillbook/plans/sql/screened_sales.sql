SELECT * FROM (SELECT DISTINCT * FROM raw_sales)
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY store, dept, date) = 1
