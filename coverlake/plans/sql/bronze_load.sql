WITH $files,
cells AS (
    SELECT 'source1' AS table_name, *
    FROM (SELECT * EXCLUDE (file_name) FROM loaded_source1)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'source2', * FROM source2 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exchange_rates', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (if(exchange_rate = 0, 0, exchange_rate) AS exchange_rate)
                FROM loaded_rates))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'secured_flags', * FROM (SELECT COLUMNS(*)::VARCHAR FROM loaded_flags)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       CASE table_name || '.' || column_name
           WHEN 'exchange_rates.exchange_rate' THEN 'double'
           WHEN 'exchange_rates.snapshot_date' THEN 'date'
           WHEN 'secured_flags.client_number' THEN 'int'
           ELSE 'string' END AS data_type,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
