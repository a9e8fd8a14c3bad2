WITH facts AS ${fact_current},
results(model, test, failures) AS (
    SELECT 'date_dim', 'unique_date_id', count(*)
    FROM (SELECT date_id FROM mart_date_dim GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'date_dim', 'unique_store_date', count(*)
    FROM (SELECT store_date FROM mart_date_dim GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'date_dim', 'accepted_flag', count(DISTINCT isholiday)
    FROM mart_date_dim WHERE isholiday NOT IN ('Y', 'N')
    UNION ALL SELECT 'date_dim', 'audit_order', count(*)
    FROM mart_date_dim WHERE update_date < insert_date
    UNION ALL SELECT 'date_dim', 'null_' || name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM mart_date_dim) ON COLUMNS(*))
    UNION ALL SELECT 'store_dim', 'unique', count(*)
    FROM (SELECT store_id, dept_id FROM mart_store_dim GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'store_dim', 'accepted_type', count(DISTINCT store_type)
    FROM mart_store_dim WHERE store_type NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'store_dim', 'known_store', count(*)
    FROM mart_store_dim ANTI JOIN raw_stores ON store = store_id
    UNION ALL SELECT 'store_dim', 'audit_order', count(*)
    FROM mart_store_dim WHERE update_date < insert_date
    UNION ALL SELECT 'store_dim', 'null_' || name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM mart_store_dim) ON COLUMNS(*))
    UNION ALL SELECT 'fact_history', 'interval', count(*)
    FROM mart_fact_history WHERE vrsn_end_date <= vrsn_start_date
    UNION ALL SELECT 'fact_history', 'known_date', count(*)
    FROM mart_fact_history ANTI JOIN mart_date_dim USING (date_id)
    UNION ALL SELECT 'fact_history', 'known_pair', count(*)
    FROM mart_fact_history ANTI JOIN mart_store_dim USING (store_id, dept_id)
    UNION ALL SELECT 'fact_history', 'one_current', count(*) FROM ${check_one_current_version}
    UNION ALL SELECT 'fact_current', 'unique', count(*)
    FROM (SELECT store_id, dept_id, date_id FROM facts GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fact_current', 'row_count', abs(count(*) - (SELECT count(*) FROM raw_sales))
    FROM facts
    UNION ALL SELECT 'store_week', 'unique', count(*)
    FROM (SELECT store_id, store_date FROM ${store_week} GROUP BY ALL HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
