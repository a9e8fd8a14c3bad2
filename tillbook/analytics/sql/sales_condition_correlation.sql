SELECT dept_id, condition_name, count(sales + value) AS observations,
       if(count(DISTINCT sales) FILTER (value IS NOT NULL) > 1
              AND count(DISTINCT value) FILTER (sales IS NOT NULL) > 1,
          corr(sales, value), NULL) AS correlation
FROM (
    SELECT dept_id, store_weekly_sales::DOUBLE AS sales,
           COLUMNS('fuel|temperature|unemployment|cpi|markdown')::DOUBLE
    FROM ${fact_current}
) UNPIVOT INCLUDE NULLS (value FOR condition_name IN (COLUMNS(* EXCLUDE (dept_id, sales))))
GROUP BY ALL
