WITH counted AS (
    SELECT DISTINCT store AS store_id, upper(replace(trim(type, ' '), 'ß', 'SS')) AS store_type,
           size AS store_size, message_id, updated_at AS vrsn_start_date
    FROM store_feed
    WHERE store IS NOT NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY store, updated_at)
),
opening AS (
    SELECT * FROM counted
    WINDOW messages AS (PARTITION BY store_id ORDER BY vrsn_start_date)
    QUALIFY row_number() OVER messages = 1
        OR store_type IS DISTINCT FROM lag(store_type) OVER messages
        OR store_size IS DISTINCT FROM lag(store_size) OVER messages
)
SELECT *, strftime(
           lead(vrsn_start_date, 1, TIMESTAMP '9999-12-31')
               OVER (PARTITION BY store_id ORDER BY vrsn_start_date),
           '%Y-%m-%d %H:%M:%S'
       ) AS vrsn_end_date
FROM opening
