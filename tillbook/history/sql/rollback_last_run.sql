SELECT store_id, dept_id, date_id, store_weekly_sales,
       if(h.vrsn_end_date = last_run, insert_date, h.update_date) AS update_date, vrsn_start_date,
       if(h.vrsn_end_date = last_run, '9999-12-31 00:00:00',
          strftime(h.vrsn_end_date, '%Y-%m-%d %H:%M:%S')) AS vrsn_end_date,
       h.vrsn_end_date = last_run AS reopened
FROM mart_fact_history h, (SELECT max(vrsn_start_date) AS last_run FROM mart_fact_history)
WHERE vrsn_start_date <> last_run
