WITH $files,
source1 AS (FROM loaded_source1),
exchange_rates AS (FROM loaded_rates),
secured_flags AS (SELECT COLUMNS(*)::VARCHAR FROM loaded_flags),
$positions, $lookups, $enriched, $silver
SELECT * FROM silver
