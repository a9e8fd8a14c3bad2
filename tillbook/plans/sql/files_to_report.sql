WITH raw_stores AS ${load_stores_files},
raw_sales AS ${load_sales_files},
raw_features AS ${load_features_files},
weeks AS (
    SELECT store_id, isholiday, store_type, store_date, sum(store_weekly_sales) AS sales,
           list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]) AS spend
    FROM ${first_build}
    GROUP BY ALL
)
SELECT store_id, isholiday, store_type, count(*) AS weeks, sum(sales)::DOUBLE AS total_sales,
       sum(spend)::DOUBLE AS total_markdown
FROM weeks
GROUP BY ALL
