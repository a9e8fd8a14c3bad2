-- The last-written message of each complete sales key.
SELECT * FROM sales_feed
WHERE store IS NOT NULL AND dept IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, dept, date ORDER BY updated_at DESC, message_id DESC
) = 1
