SELECT h.store_id, h.dept_id, h.date_id, vrsn_start_date, p.store_id IS NULL AS missing_pair,
       d.date_id IS NULL AS missing_date, vrsn_end_date = TIMESTAMP '9999-12-31' AS is_current,
       store_weekly_sales
FROM mart_fact_history h
LEFT JOIN mart_store_dim p ON p.store_id = h.store_id AND p.dept_id = h.dept_id
LEFT JOIN mart_date_dim d ON d.date_id = h.date_id
WHERE missing_pair OR missing_date
