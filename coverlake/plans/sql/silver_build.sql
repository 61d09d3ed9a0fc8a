WITH $positions, $lookups, $enriched, $silver
SELECT * FROM silver
