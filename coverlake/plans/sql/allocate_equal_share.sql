WITH $positions, $lookups, $enriched,
shares AS (
    SELECT *,
           coalesce(sum(claim) OVER (rising ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS paid,
           count(*) OVER (rising ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS waiting
    FROM claims WHERE claim > 0
    WINDOW rising AS (PARTITION BY client_group ORDER BY claim, client_number)
),
-- The level is the equal share at the first claim that such a share no longer satisfies.
levels AS (
    SELECT client_group, arg_max((500000 - paid) / waiting, waiting) AS level_eur
    FROM shares WHERE paid + claim * waiting > 500000 GROUP BY ALL
)
SELECT shares.client_group, client_number, claim::DOUBLE AS claim_eur, level_eur,
       least(claim_eur, level_eur) AS secured_amount
FROM shares LEFT JOIN levels ON shares.client_group IS NOT DISTINCT FROM levels.client_group
