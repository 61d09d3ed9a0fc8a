WITH $positions,
marked AS (
    SELECT *, [client_group, country, enterprise_size] AS attributes,
           attributes IS DISTINCT FROM lag(attributes) OVER (
               PARTITION BY client_number ORDER BY snapshot_date) AS starts
    FROM standing
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY client_number ORDER BY snapshot_date) AS version
    FROM marked
)
SELECT client_number, version::INT AS version_no, client_group, country, enterprise_size,
       min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY client_number ORDER BY version) AS valid_to,
       count(*) AS snapshot_count
FROM numbered
GROUP BY client_number, version, client_group, country, enterprise_size
