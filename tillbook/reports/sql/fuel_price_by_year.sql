-- The label is worked out in whole thousandths, so that a half cent is recognised exactly.
WITH years AS (
    SELECT sales_year, avg(fuel_price)::DOUBLE AS avg_fuel_price,
           min(fuel_price)::DOUBLE AS min_fuel_price, max(fuel_price)::DOUBLE AS max_fuel_price,
           abs(sum(fuel_price) * 1000)::HUGEINT AS total, 10 * count(fuel_price) AS step
    FROM ${store_week} GROUP BY ALL
)
SELECT * EXCLUDE (total, step),
       '$' || 0.01 * sign(avg_fuel_price)
           * (total // step + (2 * (total % step) + total // step % 2 > step)::INT) AS label
FROM years
ORDER BY sales_year
