WITH $positions,
timed AS (
    SELECT *, received_at::DATE - snapshot_date > 3 AS late, as_decimal(original_amount) AS amount
    FROM daily WHERE snapshot_date IS NOT NULL
)
SELECT snapshot_date, original_currency,
       count(*) FILTER (NOT late) AS on_time_rows,
       (sum(amount) FILTER (NOT late))::DOUBLE AS on_time_total,
       count(*) FILTER (late) AS late_rows,
       (sum(amount) FILTER (late))::DOUBLE AS late_total
FROM timed
GROUP BY ALL
