WITH weeks AS (FROM ${store_week} WHERE weekly_sales IS NOT NULL),
current_side AS (
    SELECT w.store_date, count(p.store_id) AS comparable_stores, sum(w.weekly_sales) AS total,
           coalesce(sum(w.weekly_sales) FILTER (p.store_id IS NOT NULL), 0) AS comparable_now,
           coalesce(sum(p.weekly_sales), 0) AS comparable_before
    FROM weeks w LEFT JOIN weeks p ON p.store_id = w.store_id AND p.store_date = w.store_date - 364
    GROUP BY w.store_date
),
prior_side AS (
    SELECT store_date + 364 AS store_date, sum(weekly_sales) AS earlier FROM weeks GROUP BY 1
)
SELECT store_date, comparable_stores, earlier::DECIMAL(28, 2) AS prior_sales,
       (comparable_now - comparable_before)::DECIMAL(28, 2) AS comparable_change,
       (total - comparable_now)::DECIMAL(28, 2) AS entering_sales,
       (earlier - comparable_before)::DECIMAL(28, 2) AS leaving_sales,
       total::DECIMAL(28, 2) AS total_sales
FROM current_side JOIN prior_side USING (store_date)
