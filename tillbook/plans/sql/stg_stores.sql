-- DuckDB maps letters one to one, so the sharp s is given its Unicode upper case by hand.
SELECT store AS store_id, upper(replace(trim(type, ' '), 'ß', 'SS')) AS store_type,
       size AS store_size
FROM raw_stores
