WITH $positions, $lookups
SELECT row_id, change_id, client_number, received_at, change_type, changed_at
FROM daily JOIN valid_changes USING (client_number)
WHERE changed_at > received_at AND changed_at <= received_at + INTERVAL 24 HOURS
