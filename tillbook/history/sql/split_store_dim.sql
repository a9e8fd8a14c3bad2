SELECT store_id,
       first(d.store_type ORDER BY d.update_date DESC, dept_id) AS store_type,
       first(d.store_size ORDER BY d.update_date DESC, dept_id) AS store_size,
       count(*) AS departments,
       min(d.insert_date) AS insert_date, max(d.update_date) AS update_date,
       count(DISTINCT (d.store_type, d.store_size)) > 1 AS rows_disagree
FROM mart_store_dim d
GROUP BY store_id
