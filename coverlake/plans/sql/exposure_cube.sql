WITH $positions, $lookups, $enriched, $silver
SELECT grouping(source_system, country, enterprise_size, client_secured_ind)::INT AS level_id,
       source_system, country, enterprise_size, client_secured_ind,
       count(*) AS row_count, count(DISTINCT client_number) AS client_count,
       sum(as_decimal(amount_eur))::DOUBLE AS total_eur,
       sum(as_decimal(secured_amount))::DOUBLE AS total_secured
FROM silver
GROUP BY CUBE (source_system, country, enterprise_size, client_secured_ind)
HAVING count(*) > 0
