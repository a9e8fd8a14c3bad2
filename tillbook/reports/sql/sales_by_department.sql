WITH amounts AS (
    SELECT dept_id, sum(store_weekly_sales) AS amount,
           amount IS NOT NULL AND row_number() OVER (ORDER BY amount DESC NULLS LAST, dept_id) <= 5
               AS is_top
    FROM ${fact_current} GROUP BY dept_id
)
SELECT dept_id, amount::DOUBLE AS total_sales,
       if(is_top, 'Top 5 departments', 'Other departments') AS dept_group,
       if(is_top, label, NULL) AS label
FROM ${money_labels}
ORDER BY dept_id
