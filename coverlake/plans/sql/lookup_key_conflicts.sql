WITH $lookups
SELECT 'exchange_rates' AS origin, original_currency AS currency, snapshot_date,
       NULL::INT AS client_number, count(*) AS row_count,
       count(DISTINCT [exchange_rate]) AS value_count, true AS multiplies_rows
FROM rates WHERE original_currency IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY original_currency, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'secured_flags', NULL, NULL, client_number, count(*),
       count(DISTINCT [indicator]), count(DISTINCT [indicator]) > 1
FROM flag_rows WHERE client_number IS NOT NULL
GROUP BY client_number HAVING count(*) > 1
