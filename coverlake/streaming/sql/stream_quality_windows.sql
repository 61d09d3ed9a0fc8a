WITH $positions
SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS row_count,
       count(*) FILTER (
           client_since <> '' AND NOT regexp_full_match(client_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       ) AS malformed_since,
       count(*) - count(client_number) AS missing_number,
       count(*) - count(original_amount) AS missing_amount,
       count(*) - count(snapshot_date) AS missing_date
FROM daily
GROUP BY ALL
