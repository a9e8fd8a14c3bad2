WITH raw_stores AS ${load_stores_files},
raw_sales AS ${load_sales_files},
raw_features AS ${load_features_files},
new_stores AS ${screened_stores},
new_sales AS ${screened_sales},
new_features AS ${screened_features},
opened AS (SELECT * EXCLUDE (differs) FROM ${corrected_facts} WHERE differs)
SELECT *, TIMESTAMP '2024-01-01' AS vrsn_start_date FROM opened
UNION ALL BY NAME
SELECT * EXCLUDE (insert_date, update_date, vrsn_end_date)
FROM mart_fact_history ANTI JOIN opened USING (store_id, dept_id, date_id)
WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
