WITH RECURSIVE $positions, $clusters
SELECT client_group, cluster_id, group_count, client_count
FROM clustered JOIN sizes USING (cluster_id)
