-- What store segments and similar stores are computed from.
WITH weeks AS (FROM ${store_week} WHERE weekly_sales IS NOT NULL),
stores AS (SELECT store_id, count(*) AS weeks, avg(weekly_sales) AS usual FROM weeks GROUP BY ALL),
months AS (SELECT store_id, sales_month, avg(weekly_sales) AS mean FROM weeks GROUP BY ALL)
SELECT store_id, weeks, list(coalesce(mean / usual, 1) ORDER BY sales_month) AS profile
FROM stores
CROSS JOIN range(1, 13) calendar(sales_month)
LEFT JOIN months USING (store_id, sales_month)
WHERE usual > 0
GROUP BY store_id, weeks
ORDER BY store_id
