WITH numbered AS (
    SELECT store_type, weekly_sales,
           list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]) AS spend,
           row_number() OVER (PARTITION BY store_type ORDER BY spend, store_id, store_date) - 1
               AS r,
           count(*) OVER (PARTITION BY store_type) AS n
    FROM ${store_week}
    WHERE weekly_sales IS NOT NULL AND spend IS NOT NULL
)
SELECT store_type, (1 + 10 * r // n)::INT AS decile, count(*) AS store_weeks,
       min(spend)::DOUBLE AS min_spend, max(spend)::DOUBLE AS max_spend,
       avg(spend)::DOUBLE AS avg_spend, avg(weekly_sales)::DOUBLE AS avg_sales
FROM numbered
GROUP BY ALL
