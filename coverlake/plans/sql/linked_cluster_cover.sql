WITH RECURSIVE $positions, $lookups, $enriched, $silver, $clusters
SELECT cluster_id, group_count, client_count,
       sum(as_decimal(secured_amount))::DOUBLE AS secured_total,
       (sum(as_decimal(secured_amount)) - 500000)::DOUBLE AS beyond_one_cap
FROM silver JOIN clustered USING (client_group) JOIN sizes USING (cluster_id)
WHERE group_count > 1
GROUP BY ALL HAVING beyond_one_cap > 0
