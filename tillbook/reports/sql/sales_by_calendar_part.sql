WITH facts AS ${fact_current},
amounts AS (
    SELECT 'year' AS grain, sales_year AS period, sum(store_weekly_sales) AS amount
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'month', n, sum(store_weekly_sales)
    FROM range(1, 13) months(n) LEFT JOIN facts ON n = sales_month GROUP BY ALL
    UNION ALL
    SELECT 'day', n, sum(store_weekly_sales)
    FROM range(1, 32) days(n) LEFT JOIN facts ON n = day(store_date) GROUP BY ALL
)
SELECT grain, period::INT AS period, amount::DOUBLE AS total_sales, label FROM ${money_labels}
