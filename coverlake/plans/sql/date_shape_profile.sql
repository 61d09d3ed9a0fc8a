WITH $positions
SELECT origin,
       regexp_replace(regexp_replace(client_since, '[0-9]', '9', 'g'),
                      '[A-Za-z]', 'a', 'g') AS shape,
       count(*) AS row_count,
       count(read_date(client_since)) AS readable_before,
       count(onboarding_date) AS readable_after,
       min(client_since) AS example
FROM positions
GROUP BY ALL
