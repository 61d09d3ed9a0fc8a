WITH $positions, $lookups, $enriched
SELECT * FROM (
    WITH claimants AS (
        SELECT *, snapshot_date AS cap_day, NULL AS precedence
        FROM all_enriched SEMI JOIN standing USING (origin, row_id)
    ),
    $silver
    SELECT * FROM silver
)
