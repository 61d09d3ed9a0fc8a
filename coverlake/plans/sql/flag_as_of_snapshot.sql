WITH $positions, $lookups
SELECT row_id, d.client_number, snapshot_date, change_id,
       CASE WHEN change_id IS NULL THEN agreed.client_secured_ind
            WHEN change_type = 'U' AND indicator IN ('Y', 'N') THEN indicator = 'Y'
       END AS client_secured_ind
FROM daily AS d
LEFT JOIN agreed_flags AS agreed USING (client_number)
LEFT JOIN valid_changes AS c
    ON c.client_number = d.client_number AND changed_at::DATE <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
