WITH stored AS (
    SELECT 'source1' AS table_name, column_name, column_type FROM (DESCRIBE source1)
    UNION ALL SELECT 'source2', column_name, column_type FROM (DESCRIBE source2)
    UNION ALL SELECT 'exchange_rates', column_name, column_type FROM (DESCRIBE exchange_rates)
    UNION ALL SELECT 'secured_flags', column_name, column_type FROM (DESCRIBE secured_flags)
)
SELECT table_name, column_name,
       CASE table_name || '.' || column_name
           WHEN 'exchange_rates.exchange_rate' THEN 'double'
           WHEN 'exchange_rates.snapshot_date' THEN 'date'
           WHEN 'secured_flags.client_number' THEN 'int'
           ELSE 'string' END AS expected_type,
       replace(lower(column_type), 'varchar', 'string') AS actual_type,
       expected_type = actual_type AS type_ok,
       CASE WHEN expected_type = 'int'
            THEN (SELECT count(client_number) - count(read_integer(client_number))
                  FROM secured_flags)
            ELSE 0 END AS lost_values
FROM stored
