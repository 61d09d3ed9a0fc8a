WITH corrected_rates AS (
    FROM exchange_rates ANTI JOIN rate_corrections USING (currency, snapshot_date)
    UNION ALL
    FROM rate_corrections
    QUALIFY row_id = max(row_id) OVER (PARTITION BY currency, snapshot_date)
)
SELECT * FROM (
    WITH exchange_rates AS (FROM corrected_rates), $positions, $lookups, $enriched, $silver
    SELECT * FROM silver
)
