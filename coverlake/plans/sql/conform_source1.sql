WITH $positions
SELECT row_id, $position_columns FROM positions WHERE origin = 'source1'
