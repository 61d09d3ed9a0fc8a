WITH $positions, $lookups, $enriched, $silver,
corrected_rates AS (
    FROM exchange_rates ANTI JOIN rate_corrections USING (currency, snapshot_date)
    UNION ALL
    FROM rate_corrections
    QUALIFY row_id = max(row_id) OVER (PARTITION BY currency, snapshot_date)
),
restated AS (
    WITH exchange_rates AS (FROM corrected_rates), $lookups, $enriched, $silver
    SELECT * FROM silver
),
changes AS (
    SELECT client_group,
           coalesce(sum(sign * as_decimal(amount_eur)), 0) AS exposure_change,
           coalesce(sum(sign * as_decimal(secured_amount)), 0) AS secured_change
    FROM (SELECT *, -1 AS sign FROM silver UNION ALL SELECT *, 1 FROM restated)
    GROUP BY client_group
)
SELECT client_group, exposure_change::DOUBLE AS exposure_change_eur,
       secured_change::DOUBLE AS secured_change_eur
FROM changes
WHERE exposure_change <> 0 OR secured_change <> 0
