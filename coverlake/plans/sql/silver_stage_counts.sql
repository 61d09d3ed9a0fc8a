WITH $positions, $lookups, $enriched
SELECT 1 AS stage_no, 'source1' AS stage, count(*) AS row_count FROM source1
UNION ALL SELECT 2, 'source2', count(*) FROM source2
UNION ALL SELECT 3, 'combined', count(*) FROM positions
UNION ALL SELECT 4, 'after_rates', count(*) FROM priced
UNION ALL SELECT 5, 'after_flags', count(*) FROM enriched
UNION ALL SELECT 6, 'after_size', count(*) FROM enriched
