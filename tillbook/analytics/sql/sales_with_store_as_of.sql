SELECT s.message_id, s.store, s.weekly_sales, s.updated_at, t.message_id AS store_message_id,
       upper(replace(trim(t.type, ' '), 'ß', 'SS')) AS store_type, t.size AS store_size
FROM sales_feed s LEFT JOIN store_feed t ON t.store = s.store AND t.updated_at <= s.updated_at
QUALIFY row_number() OVER (
    PARTITION BY s.message_id ORDER BY t.updated_at DESC, t.message_id DESC
) = 1
