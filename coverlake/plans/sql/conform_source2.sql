WITH $positions
SELECT $position_columns FROM positions WHERE origin = 'source2'
