SELECT * RENAME (
    store AS store_id, date AS store_date, temperature AS store_temperature, isholiday AS is_holiday
)
FROM raw_features
