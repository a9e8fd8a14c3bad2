SELECT strftime(date, '%Y%m%d')::BIGINT AS date_id, date AS store_date,
       if(bool_or(isholiday), 'Y', 'N') AS isholiday
FROM (FROM ${screened_sales} UNION ALL BY NAME FROM ${screened_features})
GROUP BY date
