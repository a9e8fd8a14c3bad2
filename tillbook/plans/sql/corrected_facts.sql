-- Every current or new fact after the rows of new_sales, new_features and new_stores, one per key.
WITH stored AS (
    SELECT * FROM mart_fact_history WHERE vrsn_end_date = TIMESTAMP '9999-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY store_id, dept_id, date_id ORDER BY vrsn_start_date DESC
    ) = 1
),
sales AS (
    SELECT store AS store_id, dept AS dept_id, strftime(date, '%Y%m%d')::BIGINT AS date_id,
           weekly_sales, true AS has_amount
    FROM new_sales
),
conditions AS (
    SELECT *, store AS store_id, strftime(date, '%Y%m%d')::BIGINT AS date_id FROM new_features
),
sizes AS (SELECT store_id, max(store_size) AS largest FROM mart_store_dim GROUP BY store_id),
facts AS (
    SELECT store_id, dept_id, date_id, h.vrsn_start_date IS NULL AS is_new,
           (h.store_size, h.store_weekly_sales, h.fuel_price, h.store_temperature, h.unemployment,
            h.cpi, h.markdown1, h.markdown2, h.markdown3, h.markdown4, h.markdown5) AS earlier,
           struct_pack(
               store_size := if(t.store IS NULL, if(is_new, largest, h.store_size), t.size),
               store_weekly_sales := if(has_amount, weekly_sales, h.store_weekly_sales),
               fuel_price := if(c.store IS NULL, h.fuel_price, c.fuel_price),
               store_temperature := if(c.store IS NULL, h.store_temperature, c.temperature),
               unemployment := if(c.store IS NULL, h.unemployment, c.unemployment),
               cpi := if(c.store IS NULL, h.cpi, c.cpi),
               markdown1 := if(c.store IS NULL, h.markdown1, c.markdown1),
               markdown2 := if(c.store IS NULL, h.markdown2, c.markdown2),
               markdown3 := if(c.store IS NULL, h.markdown3, c.markdown3),
               markdown4 := if(c.store IS NULL, h.markdown4, c.markdown4),
               markdown5 := if(c.store IS NULL, h.markdown5, c.markdown5)
           ) AS later
    FROM stored h
    FULL JOIN sales USING (store_id, dept_id, date_id)
    LEFT JOIN conditions c USING (store_id, date_id)
    LEFT JOIN sizes USING (store_id)
    LEFT JOIN (SELECT *, store AS store_id FROM new_stores) t USING (store_id)
)
SELECT store_id, dept_id, date_id, later.*, is_new OR earlier IS DISTINCT FROM later AS differs
FROM facts
