SELECT store_id, date_id, column_name, count(DISTINCT [value]) AS distinct_values,
       min(value) AS low, max(value) AS high
FROM (
    SELECT store_id, date_id,
           COLUMNS('size|fuel|temperature|unemployment|cpi|markdown')::DECIMAL(23, 7)
    FROM mart_fact_history WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (store_id, date_id))))
GROUP BY ALL
HAVING distinct_values > 1
