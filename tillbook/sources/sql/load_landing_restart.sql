WITH loaded AS (
    SELECT file_name FROM ${landed_stores}
    UNION ALL SELECT file_name FROM ${landed_sales}
    UNION ALL SELECT file_name FROM ${landed_features}
)
SELECT f.file_name, kind, if(accepted, 'loaded', 'refused') AS status, data_lines,
       count(l.file_name) AS rows_loaded, data_lines - count(l.file_name) AS rows_rejected
FROM ${landed_files} f LEFT JOIN loaded l ON l.file_name = f.file_name
GROUP BY f.file_name, kind, accepted, data_lines
