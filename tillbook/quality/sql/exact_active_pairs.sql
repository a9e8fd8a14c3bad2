-- The true numbers that approx_active_pairs estimates.
WITH reported AS (FROM (SELECT store, dept, date FROM raw_sales) WHERE COLUMNS(*) IS NOT NULL)
SELECT store_date, count(DISTINCT store) AS active_stores,
       count(DISTINCT (store, dept)) AS active_pairs
FROM (SELECT DISTINCT date AS store_date FROM reported)
JOIN reported ON date BETWEEN store_date - 90 AND store_date
GROUP BY store_date
