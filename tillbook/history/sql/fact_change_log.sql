SELECT store_id, dept_id, date_id, changed_at, column_name,
       lag(new_value) OVER versions AS old_value, new_value
FROM (
    SELECT store_id, dept_id, date_id, vrsn_start_date AS changed_at,
           COLUMNS('size|sales|fuel|temperature|unemployment|cpi|markdown')::DECIMAL(23, 7)
    FROM mart_fact_history
) UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (store_id, dept_id, date_id, changed_at)))
)
WINDOW versions AS (PARTITION BY store_id, dept_id, date_id, column_name ORDER BY changed_at)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
