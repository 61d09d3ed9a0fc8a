WITH $positions, $lookups, $enriched, $silver,
totals AS (
    SELECT client_group, count(DISTINCT client_number) AS client_count,
           coalesce(sum(as_decimal(amount_eur)), 0) AS exposure,
           coalesce(sum(as_decimal(amount_eur)) FILTER (client_secured_ind), 0) AS eligible,
           coalesce(sum(as_decimal(secured_amount)), 0)::DOUBLE AS secured_total
    FROM silver GROUP BY ALL
)
SELECT client_group, client_count, exposure::DOUBLE AS total_eur, eligible::DOUBLE AS eligible_eur,
       secured_total, secured_total / 500000 AS utilisation, eligible > 500000 AS over_cap
FROM totals
