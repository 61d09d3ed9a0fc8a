WITH $positions, $lookups, $enriched,
totals AS (
    SELECT client_group, snapshot_date, count(*) AS client_count,
           count(*) - count(amount_eur) AS unpriced_count,
           sum(as_decimal(amount_eur))::DOUBLE AS total_eur
    FROM strict_standing GROUP BY ALL
)
SELECT *, lag(total_eur) OVER by_day AS previous_eur,
       avg(total_eur) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS week_average_eur
FROM totals
WINDOW by_day AS (PARTITION BY client_group ORDER BY snapshot_date)
