WITH $positions, $lookups, $enriched, $silver,
changed_flags AS (
    SELECT client_number::VARCHAR AS client_number, indicator AS client_secured_ind
    FROM flag_pairs ANTI JOIN last_changes USING (client_number)
    UNION ALL
    SELECT client_number::VARCHAR, indicator FROM last_changes WHERE change_type = 'U'
),
changed_silver AS (
    WITH secured_flags AS (FROM changed_flags), $lookups, $enriched, $silver
    SELECT * FROM silver
),
both_states AS (
    SELECT client_group, client_number, as_decimal(secured_amount) AS earlier, 0 AS later
    FROM silver
    UNION ALL
    SELECT client_group, client_number, 0, as_decimal(secured_amount) FROM changed_silver
)
SELECT client_group, client_number,
       sum(earlier)::DOUBLE AS secured_before, sum(later)::DOUBLE AS secured_after,
       client_number IN (SELECT client_number FROM valid_changes) AS has_change
FROM both_states
GROUP BY client_group, client_number
HAVING abs(sum(later) - sum(earlier)) > 0.001
