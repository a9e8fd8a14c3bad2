WITH counted AS (
    SELECT DISTINCT * FROM sales_feed
    WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY store, dept, date, updated_at)
),
opening AS (
    SELECT * FROM counted
    WINDOW messages AS (PARTITION BY store, dept, date ORDER BY updated_at)
    QUALIFY row_number() OVER messages = 1
        OR weekly_sales IS DISTINCT FROM lag(weekly_sales) OVER messages
)
SELECT store, dept, date, weekly_sales, message_id, updated_at AS vrsn_start_date,
       strftime(
           lead(updated_at, 1, TIMESTAMP '9999-12-31')
               OVER (PARTITION BY store, dept, date ORDER BY updated_at),
           '%Y-%m-%d %H:%M:%S'
       ) AS vrsn_end_date
FROM opening
