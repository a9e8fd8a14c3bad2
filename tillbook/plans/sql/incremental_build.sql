WITH pairs AS (
    SELECT DISTINCT store AS store_id, dept AS dept_id, type, size
    FROM ${screened_sales} s LEFT JOIN ${screened_stores} t USING (store)
),
outcomes AS (
    SELECT 'date_dim' AS table_name,
           CASE WHEN d.date_id IS NULL THEN 'inserted' WHEN s.date_id IS NULL THEN 'kept'
                WHEN s.isholiday = d.isholiday THEN 'unchanged' ELSE 'changed' END AS outcome
    FROM ${screened_weeks} s FULL JOIN mart_date_dim d ON s.date_id = d.date_id
    UNION ALL
    SELECT 'store_dim',
           CASE WHEN d.store_id IS NULL THEN 'inserted' WHEN s.store_id IS NULL THEN 'kept'
                WHEN type IS DISTINCT FROM store_type OR size IS DISTINCT FROM store_size
                THEN 'changed' ELSE 'unchanged' END
    FROM pairs s FULL JOIN mart_store_dim d ON s.store_id = d.store_id AND s.dept_id = d.dept_id
    UNION ALL
    SELECT 'fact_history', outcome FROM ${fact_key_outcomes}
),
before AS (
    SELECT 'date_dim' AS table_name, count(*) AS stored FROM mart_date_dim
    UNION ALL SELECT 'store_dim', count(*) FROM mart_store_dim
    UNION ALL SELECT 'fact_history', count(*) FROM mart_fact_history
)
SELECT table_name,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'changed') AS changed,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'kept') AS kept,
       stored + inserted + if(table_name = 'fact_history', changed, 0) AS rows_after
FROM before LEFT JOIN outcomes USING (table_name)
GROUP BY table_name, stored
