SELECT time_bucket(INTERVAL 6 HOURS, received_at) - to_hours(6 * steps_back) AS period_start,
       count(*) AS deliveries, count(DISTINCT message_id) AS messages,
       count(*) FILTER (received_at > updated_at + INTERVAL 24 HOURS) AS late,
       count(*) FILTER (m.store IS NULL OR dept IS NULL OR date IS NULL) AS null_keys,
       count(m.store) - count(known.store) AS unknown_stores,
       count(*) FILTER (weekly_sales < 0) AS negative_amounts
FROM sales_feed m
LEFT JOIN (SELECT DISTINCT store FROM raw_stores) known ON known.store = m.store
CROSS JOIN range(4) periods(steps_back)
GROUP BY ALL
