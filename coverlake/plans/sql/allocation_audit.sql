WITH $positions, $lookups, $enriched, $silver
SELECT client_group, client_number, snapshot_date, amount_eur, secured_amount,
       CASE WHEN secured_amount IS NULL THEN 'missing'
            WHEN secured_amount < 0 THEN 'negative'
            WHEN secured_amount > 0 AND (amount_eur IS NULL OR amount_eur < secured_amount)
            THEN 'above_own_amount' END AS finding
FROM silver
WHERE finding IS NOT NULL
