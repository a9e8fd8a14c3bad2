SELECT date, count(DISTINCT file_name) AS files, count(*) AS row_count,
       sum(weekly_sales)::DECIMAL(28, 2) AS total_sales
FROM ${landed_sales}
GROUP BY date
