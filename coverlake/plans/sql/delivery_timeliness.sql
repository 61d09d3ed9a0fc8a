WITH $positions,
compared AS (
    SELECT *, received_at::DATE - snapshot_date AS delay,
           row_number() OVER arrival = 1 AS is_first,
           ($position_columns) AS content,
           content IS NOT DISTINCT FROM lag(content) OVER arrival AS is_same
    FROM daily WHERE client_number IS NOT NULL AND snapshot_date IS NOT NULL
    WINDOW arrival AS (PARTITION BY client_number, snapshot_date ORDER BY received_at, row_id)
),
per_client AS (
    SELECT snapshot_date, client_number, count(*) AS versions, min(delay) AS first_delay,
           max(delay) FILTER (NOT is_same) AS last_delay,
           bool_or(NOT is_first AND NOT is_same) AS was_revised
    FROM compared GROUP BY ALL
)
SELECT snapshot_date,
       count(*) AS client_count,
       avg((first_delay <= 1)::INT) AS next_day_share,
       avg((first_delay <= 3)::INT) AS on_time_share,
       count(*) FILTER (versions > 1 AND NOT was_revised) AS resent_count,
       count(*) FILTER (was_revised) AS revised_count,
       max(last_delay)::INT AS days_to_settle
FROM per_client
GROUP BY ALL
