WITH $positions, $lookups, $enriched, $silver
SELECT * REPLACE (
    nullif(source_system, '') AS source_system,
    nullif(client_group, '') AS client_group,
    nullif(original_currency, '') AS original_currency,
    nullif(loan_check, '') AS loan_check,
    nullif(country, '') AS country,
    nullif(discount_check, '') AS discount_check
)
FROM silver
