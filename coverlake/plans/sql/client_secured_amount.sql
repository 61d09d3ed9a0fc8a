WITH $positions, $lookups, $enriched, $silver
SELECT secured_amount FROM silver WHERE client_number = 6991
