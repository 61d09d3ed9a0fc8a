-- The cluster of each client group, named after the lowest group that reaches it, and its size.
members AS (
    SELECT DISTINCT client_group, CASE WHEN client_number > 0 THEN client_number END AS client
    FROM positions WHERE client_group <> ''
),
links AS (
    SELECT DISTINCT a.client_group AS here, b.client_group AS there
    FROM members AS a JOIN members AS b USING (client)
),
reached (start_group, client_group) AS (
    SELECT DISTINCT client_group, client_group FROM members
    UNION
    SELECT start_group, there FROM reached JOIN links ON here = client_group
    WHERE there > start_group
),
clustered AS (
    SELECT client_group, min(start_group) AS cluster_id FROM reached GROUP BY client_group
),
sizes AS (
    SELECT cluster_id, count(DISTINCT client_group) AS group_count,
           count(DISTINCT client) AS client_count
    FROM clustered JOIN members USING (client_group) GROUP BY cluster_id
)
