WITH $positions
SELECT origin, $position_columns FROM positions
