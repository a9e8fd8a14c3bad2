SELECT * EXCLUDE (file_name) FROM ${landed_stores}
