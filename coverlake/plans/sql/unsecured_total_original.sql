WITH $positions, $lookups, $enriched
SELECT sum(as_decimal(original_amount))::DOUBLE AS total_original
FROM enriched WHERE client_secured_ind IS FALSE
