WITH written AS ${store_dim_changes}
SELECT w.*, coalesce(d.insert_date, TIMESTAMP '2024-01-01') AS insert_date,
       TIMESTAMP '2024-01-01' AS update_date
FROM written w LEFT JOIN mart_store_dim d USING (store_id, dept_id)
UNION ALL
FROM mart_store_dim ANTI JOIN written USING (store_id, dept_id)
