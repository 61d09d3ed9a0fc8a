WITH $positions, $lookups, $enriched
SELECT client_group, client_number, claim::DOUBLE AS claim_eur,
       (sum(claim) OVER (PARTITION BY client_group))::DOUBLE AS group_claim_eur,
       claim_eur * least(1, 500000 / group_claim_eur) AS secured_amount
FROM claims WHERE claim > 0
