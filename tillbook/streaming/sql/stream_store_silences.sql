SELECT store, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY store ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT store, received_at FROM sales_feed WHERE store IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM sales_feed))
    > last_heard + INTERVAL 192 HOURS
