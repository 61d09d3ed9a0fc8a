WITH $positions
SELECT client_number, snapshot_date,
       count(*) AS position_count,
       count(*) FILTER (origin = 'source1') AS source1_count,
       count(DISTINCT (client_group, original_amount, original_currency)) AS version_count,
       count(DISTINCT number_text) AS spelling_count
FROM positions
WHERE client_number IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
