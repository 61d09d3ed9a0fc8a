WITH cells AS (
    SELECT 'source1' AS origin, * FROM (SELECT * EXCLUDE (row_id) FROM source1)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'source2', * FROM source2 UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY origin, column_name, cell) AS uses FROM cells)
SELECT origin, column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY uses DESC, cell) AS top_value,
       count(cell) FILTER (
           CASE WHEN column_name IN ('client_number', 'number_of_employees')
                THEN read_integer(cell) IS NULL
                WHEN column_name = 'client_amount' THEN read_number(cell) IS NULL
                WHEN column_name = 'snapshot_date' THEN read_date(cell) IS NULL
                WHEN column_name = 'client_since' THEN read_date(cell[1:10]) IS NULL END
       ) AS unreadable_count
FROM counted
GROUP BY ALL
