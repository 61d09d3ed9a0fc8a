WITH $lookups
SELECT client_number, indicator AS client_secured_ind, change_id
FROM last_changes WHERE change_type = 'U'
UNION ALL
SELECT client_number, indicator, NULL FROM flag_pairs ANTI JOIN last_changes USING (client_number)
