WITH $positions
SELECT origin, row_id, $position_columns
FROM all_positions
WHERE origin <> 'source2' AND client_number IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_number
    ORDER BY snapshot_date DESC, origin = 'source1', received_at DESC, row_id DESC) = 1
