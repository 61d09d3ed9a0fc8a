WITH $positions, $lookups, $enriched
SELECT sum(as_decimal(amount_eur))::DOUBLE AS total_eur
FROM enriched WHERE source_system = 'Source2'
