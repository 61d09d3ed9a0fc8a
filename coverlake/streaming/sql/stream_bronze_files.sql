WITH $files
SELECT * FROM loaded_source1
