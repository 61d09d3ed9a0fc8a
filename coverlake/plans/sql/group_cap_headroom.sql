WITH $positions, $lookups, $enriched,
totalled AS (
    SELECT *, sum(claim) OVER (PARTITION BY client_group ORDER BY client_number) AS through
    FROM claims
)
SELECT client_group, client_number, row_count, claim::DOUBLE AS client_eur,
       through::DOUBLE AS running_eur, (500000 - through)::DOUBLE AS remaining_eur,
       lag(remaining_eur) OVER (
           PARTITION BY client_group ORDER BY client_number) AS previous_remaining_eur
FROM totalled
