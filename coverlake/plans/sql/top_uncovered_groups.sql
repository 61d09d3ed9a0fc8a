WITH $positions, $lookups, $enriched, $silver,
clients AS (
    SELECT client_group, client_number,
           sum(coalesce(as_decimal(amount_eur), 0) - coalesce(as_decimal(secured_amount), 0))
               AS bare
    FROM silver WHERE client_group IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sum(bare) DESC, client_group))::INT AS rank_no,
       client_group, sum(bare)::DOUBLE AS uncovered_eur,
       first(client_number ORDER BY bare DESC, client_number)
           FILTER (client_number IS NOT NULL) AS top_client,
       (max(bare) FILTER (client_number IS NOT NULL))::DOUBLE AS top_client_eur
FROM clients
GROUP BY client_group
QUALIFY rank_no <= 100
