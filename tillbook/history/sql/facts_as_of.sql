SELECT * EXCLUDE (insert_date, update_date, vrsn_end_date)
FROM (
    SELECT *, count(*) FILTER (vrsn_start_date > TIMESTAMP '2022-06-01')
                  OVER (PARTITION BY store_id, dept_id, date_id) AS later_versions
    FROM mart_fact_history
)
WHERE vrsn_start_date <= TIMESTAMP '2022-06-01' AND vrsn_end_date > TIMESTAMP '2022-06-01'
QUALIFY row_number() OVER (
    PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date DESC
) = 1
