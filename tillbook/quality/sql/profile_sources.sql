WITH sales AS (
    SELECT count(*) AS sales_rows, min(date) AS sales_first, max(date) AS sales_last,
           count(DISTINCT date) AS sales_weeks, count(*) FILTER (weekly_sales < 0) AS negative_rows,
           (sum(weekly_sales) FILTER (weekly_sales < 0))::DECIMAL(28, 2) AS negative_total,
           count(DISTINCT (store, dept)) FILTER (store IS NOT NULL AND dept IS NOT NULL) AS pairs,
           count(DISTINCT dept) AS departments
    FROM raw_sales
),
features AS (
    SELECT count(*) AS features_rows, min(date) AS features_first, max(date) AS features_last,
           count(DISTINCT date) AS features_weeks,
           min(date) FILTER (coalesce(markdown1, markdown2, markdown3, markdown4, markdown5)
               IS NOT NULL) AS markdown_start,
           count(*) - count(cpi) AS cpi_nulls, min(date) FILTER (cpi IS NULL) AS cpi_first_null,
           count(*) - count(unemployment) AS unemployment_nulls,
           min(date) FILTER (unemployment IS NULL) AS unemployment_first_null
    FROM raw_features
),
weeks AS (
    SELECT count(DISTINCT [isholiday]) AS flags
    FROM (FROM raw_sales UNION ALL BY NAME FROM raw_features)
    WHERE date IS NOT NULL GROUP BY date
)
SELECT (SELECT count(*) FROM raw_stores) AS stores_rows, sales_rows, features_rows,
       sales_first, sales_last, sales_weeks, features_first, features_last, features_weeks,
       (SELECT count(*) FROM raw_features WHERE date > sales_last) AS features_after_sales,
       (SELECT count(*) FROM raw_sales ANTI JOIN raw_features USING (store, date))
           AS sales_unmatched,
       (SELECT count(*) FROM weeks WHERE flags = 1) AS weeks_one_flag,
       (SELECT count(*) FROM weeks WHERE flags > 1) AS weeks_mixed_flags,
       negative_rows, negative_rows / nullif(sales_rows, 0) AS negative_share, negative_total,
       pairs, departments, markdown_start, cpi_nulls, cpi_first_null,
       unemployment_nulls, unemployment_first_null
FROM sales, features
