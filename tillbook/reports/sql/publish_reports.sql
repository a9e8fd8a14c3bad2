WITH weeks AS ${store_week},
report_rows(report_no, total) AS (
    SELECT 1, sum(weekly_sales) FROM weeks GROUP BY store_id, isholiday
    UNION ALL SELECT 2, total_sales FROM ${sales_by_temperature_year}
    UNION ALL SELECT 3, total_sales FROM ${sales_by_store_size}
    UNION ALL SELECT 4, total_sales FROM ${sales_by_type_month}
    UNION ALL SELECT 5, list_sum([*COLUMNS('markdown')]) FROM ${markdowns_by_year_store}
    UNION ALL SELECT 6, total_sales FROM ${sales_by_store_type}
    UNION ALL SELECT 7, avg_fuel_price FROM ${fuel_price_by_year}
    UNION ALL SELECT 8, total_sales FROM ${sales_by_date}
    UNION ALL SELECT 9, total_sales FROM ${sales_by_cpi}
    UNION ALL SELECT 10, total_sales FROM ${sales_by_department}
)
SELECT n::INT AS report_no, count(report_no) AS row_count, sum(total) AS control_total,
       bool_and(sum(total) IS NOT NULL) OVER () AS published
FROM range(1, 11) reports(n) LEFT JOIN report_rows ON n = report_no
GROUP BY n
