WITH $positions, $lookups
SELECT row_id, client_number,
       CASE indicator WHEN 'Y' THEN true WHEN 'N' THEN false END AS client_secured_ind
FROM positions LEFT JOIN flag_pairs USING (client_number)
WHERE origin = 'source1'
