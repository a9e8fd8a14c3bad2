SELECT sales_year, count(*) AS store_weeks, count(*) FILTER (recorded) AS recorded_weeks,
       min(store_date) FILTER (recorded) AS first_recorded,
       if(bool_or(recorded), 'Recorded', 'Not recorded') AS status
FROM (SELECT *, list_count([*COLUMNS('markdown')]) > 0 AS recorded FROM ${store_week})
GROUP BY sales_year
