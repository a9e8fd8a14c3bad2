SELECT * EXCLUDE (file_name) FROM ${landed_sales}
