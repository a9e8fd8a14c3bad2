WITH weeks AS (
    SELECT store, date, max(cpi) AS cpi, max(unemployment) AS unemployment
    FROM raw_features WHERE store IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT w.store, w.date, c.cpi, (w.date - c.date)::INT AS cpi_age_days,
       u.unemployment, (w.date - u.date)::INT AS unemployment_age_days
FROM weeks w
ASOF LEFT JOIN (FROM weeks WHERE cpi IS NOT NULL) c ON c.store = w.store AND c.date <= w.date
ASOF LEFT JOIN (FROM weeks WHERE unemployment IS NOT NULL) u
    ON u.store = w.store AND u.date <= w.date
