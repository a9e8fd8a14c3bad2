WITH source AS (
    SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date AS store_date,
           if(bool_or(isholiday), 'Y', 'N') AS isholiday
    FROM (FROM raw_sales UNION ALL BY NAME FROM raw_features)
    WHERE date IS NOT NULL
    GROUP BY date
),
written AS (FROM source ANTI JOIN mart_date_dim USING (date_id, isholiday))
SELECT w.*, coalesce(d.insert_date, TIMESTAMP '2024-01-01') AS insert_date,
       TIMESTAMP '2024-01-01' AS update_date
FROM written w LEFT JOIN mart_date_dim d USING (date_id)
UNION ALL
FROM mart_date_dim ANTI JOIN written USING (date_id)
