WITH $positions, $lookups, $enriched
SELECT * FROM (
    WITH claimants AS (
        SELECT *, NULL AS cap_day, row_id AS precedence FROM enriched WHERE origin = 'source1'
    ),
    $silver
    SELECT row_id, client_group, client_number, amount_eur, client_secured_ind, secured_amount
    FROM allocated
)
