-- The store-weeks that the regression of sales on conditions uses.
SELECT * FROM (
    SELECT store_id, ln(weekly_sales) AS log_sales,
           COLUMNS('temperature|fuel_price|cpi|unemployment')::DOUBLE,
           list_sum([markdown1, markdown2, markdown3, markdown4, markdown5]) / 1000 AS markdown,
           (isholiday IN ${holiday_spellings})::DOUBLE AS holiday
    FROM ${store_week}
    WHERE weekly_sales > 0
)
WHERE COLUMNS(*) IS NOT NULL
