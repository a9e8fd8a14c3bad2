WITH opened AS (FROM ${fact_key_outcomes} WHERE outcome IN ('inserted', 'changed')),
versions AS (
    SELECT h.* REPLACE (
        if(outcome IS NOT NULL AND vrsn_end_date = TIMESTAMP '9999-12-31',
           TIMESTAMP '2024-01-01', vrsn_end_date) AS vrsn_end_date
    )
    FROM mart_fact_history h LEFT JOIN opened USING (store_id, dept_id, date_id)
    UNION ALL
    SELECT *, TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-01',
           TIMESTAMP '9999-12-31'
    FROM ${screened_facts} SEMI JOIN opened USING (store_id, dept_id, date_id)
)
SELECT * REPLACE (
    if(vrsn_end_date < TIMESTAMP '9999-12-31', greatest(update_date, vrsn_end_date), update_date)
        AS update_date,
    strftime(vrsn_end_date, '%Y-%m-%d %H:%M:%S') AS vrsn_end_date
)
FROM versions
