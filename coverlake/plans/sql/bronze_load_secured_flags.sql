WITH $files
SELECT * FROM loaded_flags
