-- Two more decimal places keep both medians exact.
WITH centred AS (
    SELECT *, median(weekly_sales::DECIMAL(24, 4)) OVER (PARTITION BY store, dept) AS middle
    FROM (SELECT DISTINCT store, dept, date, weekly_sales FROM raw_sales)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY store, dept) >= 8
),
scaled AS (
    SELECT *, median(abs(weekly_sales - middle)) OVER (PARTITION BY store, dept) AS spread
    FROM centred
)
SELECT store, dept, date, weekly_sales, middle::DOUBLE AS median_sales,
       spread::DOUBLE AS median_deviation, (weekly_sales - middle)::DOUBLE / spread AS score
FROM scaled
WHERE spread > 0 AND abs(weekly_sales - middle) > 5 * spread
