WITH $positions, $lookups, $enriched,
newest AS (
    FROM strict_standing
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY client_number)
)
SELECT client_group, count(*) AS client_count, count(*) - count(amount_eur) AS unpriced_count,
       sum(as_decimal(amount_eur))::DOUBLE AS total_eur, max(snapshot_date) AS latest_date
FROM newest
GROUP BY ALL
