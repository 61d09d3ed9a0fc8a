WITH $positions,
known AS (
    FROM daily WHERE received_at < TIMESTAMP '2024-03-20 00:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY client_number, snapshot_date ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT client_number, snapshot_date,
       known.row_id AS known_row_id, known.original_amount AS known_amount,
       standing.row_id AS final_row_id, standing.original_amount AS final_amount,
       known_amount IS DISTINCT FROM final_amount AS amount_revised
FROM known JOIN standing USING (client_number, snapshot_date)
