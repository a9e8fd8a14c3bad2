-- Each landed file, with its kind and whether line 1 is the header of that kind.
SELECT file_name, kind,
       coalesce(bool_or(line_no = 1 AND lower(line_text) = header), false) AS accepted,
       count(*) FILTER (line_no <> 1) AS data_lines
FROM landing_lines
JOIN (VALUES
    ('stores', 'store,type,size'),
    ('sales', 'store,dept,date,weekly_sales,isholiday'),
    ('features', 'store,date,temperature,fuel_price,'
        || 'markdown1,markdown2,markdown3,markdown4,markdown5,cpi,unemployment,isholiday')
) kinds(kind, header) ON starts_with(file_name, kind || '_')
GROUP BY ALL
