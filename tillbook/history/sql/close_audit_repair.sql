SELECT store_id, dept_id, date_id, vrsn_start_date, h.update_date AS old_update_date,
       vrsn_end_date AS update_date
FROM mart_fact_history h
WHERE vrsn_end_date < TIMESTAMP '9999-12-31' AND h.update_date < vrsn_end_date
