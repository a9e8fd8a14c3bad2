WITH required(table_name, column_name, store, dept, date, missing) AS (
    SELECT 'raw_sales', unnest(['store', 'dept', 'date']), store, dept, date,
           unnest([store IS NULL, dept IS NULL, date IS NULL])
    FROM raw_sales
    UNION ALL
    SELECT 'raw_stores', unnest(['store', 'type', 'size']), store, NULL, NULL,
           unnest([store IS NULL, type IS NULL, size IS NULL])
    FROM raw_stores
    UNION ALL
    SELECT 'raw_features', unnest(['store', 'fuel_price']), store, NULL, date,
           unnest([store IS NULL, fuel_price IS NULL])
    FROM raw_features
)
SELECT * EXCLUDE (missing) FROM required WHERE missing
