WITH $files,
layouts (origin, expected) AS (VALUES
    ('source1_lines', ['', 'data_source', 'client_group', 'client_number', 'client_amount',
                       'currency', 'number_of_employees', 'client_location', 'client_since',
                       'eligible_for_discount', 'snapshot_date']),
    ('rate_lines', ['', 'currency', 'exchange_rate', 'snapshot_date']),
    ('flag_lines', ['client_number', 'client_secured_ind'])
),
counts AS (SELECT origin, file_name, count(*) AS records FROM records GROUP BY ALL)
SELECT origin, file_name,
       CASE WHEN names IS NULL THEN 'empty'
            WHEN names = expected THEN 'ok'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS verdict,
       coalesce(len(names), 0)::INT AS header_fields,
       coalesce(counts.records, 0) AS record_count
FROM (SELECT DISTINCT origin, file_name FROM all_lines)
JOIN layouts USING (origin)
LEFT JOIN headers USING (origin, file_name)
LEFT JOIN counts USING (origin, file_name)
