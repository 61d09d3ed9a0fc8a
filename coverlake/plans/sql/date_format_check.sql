SELECT row_id, client_since,
       client_since = ''
       OR regexp_full_match(client_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS is_valid
FROM source1
