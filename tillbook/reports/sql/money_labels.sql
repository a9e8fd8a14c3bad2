-- Adds a label to each row of `amounts`, a table with a decimal `amount` that the caller defines.
WITH in_units AS (
    SELECT *, (abs(amount) * 100)::HUGEINT AS cents,
           CASE WHEN abs(amount) >= 1000000000 THEN 'B' WHEN abs(amount) >= 1000000 THEN 'M'
                WHEN abs(amount) >= 1000 THEN 'K' ELSE '' END AS unit,
           CASE unit WHEN 'B' THEN 1000000000 WHEN 'M' THEN 100000000
                WHEN 'K' THEN 100000 ELSE 100 END AS step,
           sign(amount) * (cents // step + (2 * (cents % step) + cents // step % 2 > step)::INT)
               AS steps
    FROM amounts
)
SELECT * EXCLUDE (cents, unit, step, steps),
       coalesce('$' || CASE unit WHEN 'B' THEN (steps * 0.01)::TEXT
                            WHEN '' THEN format('{:,}', steps::BIGINT)
                            ELSE steps::TEXT END || unit, '') AS label
FROM in_units
