WITH series AS (
    SELECT store_id, dept_id, count(*) AS weeks,
           list({'level': weekly_sales::DOUBLE, 'errors': 0::DOUBLE} ORDER BY store_date) AS steps
    FROM ${cells} GROUP BY ALL
),
fits AS (
    SELECT store_id, dept_id, weeks, tenths / 10 AS alpha,
           list_reduce(steps, lambda fit, cell: {
               'level': fit.level + tenths / 10 * (cell.level - fit.level),
               'errors': fit.errors + (cell.level - fit.level) * (cell.level - fit.level)
           }) AS outcome
    FROM series, range(1, 10) weights(tenths)
)
SELECT store_id, dept_id, weeks, alpha, outcome.level AS forecast,
       sqrt(outcome.errors / nullif(weeks - 1, 0)) AS rmse
FROM fits
QUALIFY row_number() OVER (PARTITION BY store_id, dept_id ORDER BY outcome.errors, alpha) = 1
