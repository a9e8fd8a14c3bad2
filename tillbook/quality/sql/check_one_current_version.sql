SELECT store_id, dept_id, date_id,
       count(*) FILTER (vrsn_end_date = TIMESTAMP '9999-12-31') AS current_rows,
       count(*) AS total_rows
FROM mart_fact_history
GROUP BY ALL
HAVING current_rows <> 1
