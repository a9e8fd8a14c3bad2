WITH weeks AS ${store_week},
controls(dataset, row_count, total) AS (
    SELECT 'sales_by_temperature_band',
           count(DISTINCT (sales_year, least(greatest(floor(temperature / 10), 0), 10))),
           sum(weekly_sales)
    FROM weeks WHERE temperature IS NOT NULL
    UNION ALL
    SELECT 'markdown_series', 5 * count(DISTINCT sales_year) * (count(DISTINCT store_id) + 1),
           sum(list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]))
    FROM weeks
    UNION ALL
    SELECT 'markdown_coverage', count(DISTINCT sales_year),
           count(coalesce(markdown1, markdown2, markdown3, markdown4, markdown5))
    FROM weeks
    UNION ALL
    SELECT 'store_type_share', 3, sum(weekly_sales) FROM weeks WHERE store_type IN ('A', 'B', 'C')
    UNION ALL
    SELECT 'sales_by_calendar_part', count(DISTINCT sales_year) + 43, sum(weekly_sales) FROM weeks
)
SELECT dataset, row_count, total::DOUBLE AS control_total,
       count(total) OVER () = 5
           AND EXISTS (FROM weeks WHERE fuel_price IS NOT NULL)
           AND EXISTS (FROM weeks WHERE weekly_sales IS NOT NULL AND cpi IS NOT NULL) AS published
FROM controls
