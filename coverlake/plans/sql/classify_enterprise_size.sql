WITH $positions
SELECT row_id, number_of_employees, enterprise_size FROM positions WHERE origin = 'source1'
