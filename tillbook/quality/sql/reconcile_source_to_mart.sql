SELECT coalesce(store, store_id) AS store_id, coalesce(date, store_date) AS store_date,
       coalesce(s.n, 0) AS source_rows, coalesce(m.n, 0) AS mart_rows,
       coalesce(s.total, 0)::DECIMAL(28, 2) AS source_sales,
       coalesce(m.total, 0)::DECIMAL(28, 2) AS mart_sales
FROM (SELECT store, date, count(*) AS n, sum(weekly_sales) AS total FROM raw_sales GROUP BY ALL) s
FULL JOIN (
    SELECT store_id, store_date, count(*) AS n, sum(store_weekly_sales) AS total
    FROM ${fact_current} GROUP BY ALL
) m ON store IS NOT DISTINCT FROM store_id AND date IS NOT DISTINCT FROM store_date
WHERE source_rows <> mart_rows OR source_sales <> mart_sales
