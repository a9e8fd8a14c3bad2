WITH conditions AS (
    SELECT * FROM feature_feed
    QUALIFY row_number() OVER (
        PARTITION BY store, date ORDER BY updated_at DESC, message_id DESC
    ) = 1
)
SELECT store AS store_id, dept AS dept_id, strftime(date, '%Y%m%d')::BIGINT AS date_id,
       weekly_sales AS store_weekly_sales, c.message_id IS NOT NULL AS has_conditions, fuel_price,
       temperature AS store_temperature, unemployment, cpi, COLUMNS('markdown')
FROM ${winning_sales} s LEFT JOIN conditions c USING (store, date)
