-- The stored flags that mean a holiday week.
SELECT isholiday FROM mart_date_dim
WHERE upper(regexp_replace(isholiday, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('Y', 'TRUE', 'T', '1')
