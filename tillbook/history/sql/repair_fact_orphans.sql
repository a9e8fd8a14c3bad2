SELECT table_name, store_id, dept_id, date_id, count(*) FILTER (is_current) AS current_facts,
       (sum(store_weekly_sales) FILTER (is_current))::DECIMAL(28, 2) AS current_sales
FROM (
    SELECT 'store_dim' AS table_name, * EXCLUDE (date_id) FROM ${check_fact_orphans}
    WHERE missing_pair
    UNION ALL BY NAME
    SELECT 'date_dim' AS table_name, * EXCLUDE (store_id, dept_id) FROM ${check_fact_orphans}
    WHERE missing_date AND try_strptime(date_id::TEXT, '%Y%m%d') IS NOT NULL
)
GROUP BY ALL
