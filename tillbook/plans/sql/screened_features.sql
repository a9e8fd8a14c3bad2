SELECT * FROM (SELECT DISTINCT * FROM raw_features)
WHERE store IS NOT NULL AND date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY store, date) = 1
