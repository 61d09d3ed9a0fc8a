WITH $positions, $lookups,
held AS (SELECT client_number, count(*) AS n FROM positions GROUP BY ALL),
listed AS (
    SELECT client_number, count(*) AS n, count(*) FILTER (indicator IN ('Y', 'N')) AS usable
    FROM flag_rows GROUP BY ALL
)
SELECT client_number,
       CASE WHEN listed.n IS NULL THEN 'not_in_lookup'
            WHEN held.n IS NULL THEN 'no_position'
            WHEN usable = 0 THEN 'undecodable' END AS gap,
       coalesce(held.n, 0) AS position_count, coalesce(listed.n, 0) AS flag_rows
FROM held FULL JOIN listed USING (client_number)
WHERE client_number IS NOT NULL AND gap IS NOT NULL
