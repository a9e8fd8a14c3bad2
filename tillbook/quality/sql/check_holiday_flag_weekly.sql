SELECT date AS store_date, count(DISTINCT [isholiday]) AS flag_values,
       count(*) FILTER (isholiday) AS true_rows, count(*) FILTER (NOT isholiday) AS false_rows,
       count(*) FILTER (isholiday IS NULL) AS null_rows
FROM (FROM raw_sales UNION ALL BY NAME FROM raw_features)
GROUP BY date
HAVING flag_values > 1
