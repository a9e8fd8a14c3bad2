WITH by_fact AS (
    SELECT store_id, store_date, count(*) AS facts,
           sum(list_sum([markdown1, markdown2, markdown3, markdown4, markdown5])) AS repeated
    FROM ${fact_current} GROUP BY ALL
)
SELECT sales_year, sum(facts)::BIGINT AS fact_rows, count(*) AS store_weeks, max(facts) AS max_rows,
       avg(facts) AS rows_per_week, sum(repeated)::DOUBLE AS markdown_by_fact,
       sum(list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]))::DOUBLE
           AS markdown_by_week,
       markdown_by_fact / nullif(markdown_by_week, 0) AS inflation
FROM by_fact JOIN ${store_week} USING (store_id, store_date)
GROUP BY sales_year
