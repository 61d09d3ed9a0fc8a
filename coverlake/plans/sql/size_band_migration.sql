WITH $positions,
moves AS (
    SELECT arg_min(enterprise_size, snapshot_date) AS from_size,
           arg_max(enterprise_size, snapshot_date) AS to_size
    FROM standing GROUP BY client_number HAVING count(*) > 1
)
SELECT from_size, to_size, count(*) AS client_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_size) AS from_share
FROM moves
GROUP BY from_size, to_size
