SELECT store_id, isholiday,
       if(isholiday IN ${holiday_spellings}, 'Holiday weeks', 'Other weeks') AS week_type,
       total_sales
FROM (
    SELECT store_id, isholiday, sum(store_weekly_sales)::DOUBLE AS total_sales
    FROM ${fact_current} GROUP BY ALL
)
ORDER BY store_id, isholiday
