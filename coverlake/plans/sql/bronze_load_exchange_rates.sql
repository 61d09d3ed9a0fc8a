WITH $files
SELECT * FROM loaded_rates
