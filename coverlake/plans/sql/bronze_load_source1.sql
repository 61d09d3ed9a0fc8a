WITH $files
SELECT * EXCLUDE (file_name) FROM loaded_source1
