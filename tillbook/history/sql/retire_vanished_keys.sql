WITH closed AS (
    FROM mart_fact_history ANTI JOIN raw_sales
        ON store = store_id AND dept = dept_id AND strftime(date, '%Y%m%d')::BIGINT = date_id
    WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
),
pairs AS (
    SELECT *, NOT EXISTS (FROM raw_sales WHERE store = store_id AND dept = dept_id) AS is_deleted
    FROM mart_store_dim
)
SELECT store_id, dept_id, is_deleted,
       if(is_deleted, TIMESTAMP '2024-01-01', pairs.update_date) AS update_date,
       count(date_id) AS facts_closed,
       coalesce(sum(store_weekly_sales), 0)::DECIMAL(28, 2) AS sales_closed
FROM pairs LEFT JOIN closed USING (store_id, dept_id)
GROUP BY ALL
