-- What a snapshot does with each key that is in the source or has a current version.
WITH both_sides AS (
    SELECT *, true AS in_source FROM ${screened_facts}
    UNION ALL BY NAME
    SELECT *, false AS in_source FROM mart_fact_history
    WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
)
SELECT store_id, dept_id, date_id,
       CASE WHEN bool_and(in_source) THEN 'inserted'
            WHEN NOT bool_or(in_source) THEN 'kept'
            WHEN count(DISTINCT (
                store_size, store_weekly_sales, fuel_price, store_temperature, unemployment, cpi,
                markdown1, markdown2, markdown3, markdown4, markdown5
            )) > 1 THEN 'changed'
            ELSE 'unchanged' END AS outcome
FROM both_sides
GROUP BY ALL
