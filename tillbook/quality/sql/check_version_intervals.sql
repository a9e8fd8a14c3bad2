SELECT store_id, dept_id, date_id, vrsn_start_date, problem, next_start
FROM (
    SELECT *, lead(vrsn_start_date) OVER (
        PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date
    ) AS next_start
    FROM mart_fact_history
), (VALUES ('not_positive'), ('gap'), ('overlap')) problems(problem)
WHERE CASE problem WHEN 'not_positive' THEN vrsn_end_date <= vrsn_start_date
                   WHEN 'gap' THEN vrsn_end_date < next_start
                   ELSE vrsn_end_date > next_start END
