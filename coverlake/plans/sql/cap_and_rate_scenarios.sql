WITH $positions, $lookups, $enriched,
shocked AS (
    SELECT client_group, exchange_rate, as_decimal(amount_eur) AS amount,
           unnest([-20, 0, 20]) AS shock_percent
    FROM (SELECT client_group, exchange_rate, amount_eur FROM enriched WHERE client_secured_ind
          UNION ALL SELECT NULL, NULL, NULL)
),
group_claims AS (
    SELECT shock_percent, unnest([100000, 250000, 500000, 1000000]) AS cap_eur,
           greatest(0, sum(amount * (100 + if(exchange_rate IS NULL, 0, shock_percent)) * 0.01))
               AS claim
    FROM shocked GROUP BY client_group, shock_percent
)
SELECT cap_eur, shock_percent, count(*) FILTER (claim > cap_eur) AS capped_groups,
       sum(least(claim, cap_eur))::DOUBLE AS covered_eur,
       sum(greatest(claim - cap_eur, 0))::DOUBLE AS excess_eur
FROM group_claims
GROUP BY ALL
