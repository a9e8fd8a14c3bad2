WITH weeks AS ${store_week},
selected AS (
    SELECT unnest(['All stores', 'Store ' || store_id]) AS selection, sales_year,
           [markdown1, markdown2, markdown3, markdown4, markdown5] AS markdowns
    FROM weeks
),
amounts AS (
    SELECT selection, sales_year, 'MarkDown' || n AS markdown, sum(markdowns[n]) AS amount
    FROM (SELECT DISTINCT selection FROM selected)
    CROSS JOIN (SELECT DISTINCT sales_year FROM weeks)
    CROSS JOIN range(1, 6) numbers(n)
    LEFT JOIN selected USING (selection, sales_year)
    GROUP BY ALL
)
SELECT selection, sales_year, markdown, amount::DOUBLE AS total, label FROM ${money_labels}
