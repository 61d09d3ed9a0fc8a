WITH $positions
SELECT origin, number_text AS client_number, client_since, client_since[1:10] AS repaired_since,
       length(client_since) > 10 AS was_cut, onboarding_date
FROM positions
WHERE client_since <> '' AND NOT regexp_full_match(client_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
