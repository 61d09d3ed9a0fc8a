WITH $positions
SELECT origin, client_group, client_number, client_amount, currency, snapshot_date,
       concat_ws(',',
           CASE WHEN coalesce(client_group, '') = '' THEN 'client_group' END,
           CASE WHEN read_integer(client_number) IS NULL THEN 'client_number' END,
           CASE WHEN read_number(client_amount) IS NULL THEN 'client_amount' END,
           CASE WHEN coalesce(currency, '') = '' THEN 'currency' END,
           CASE WHEN read_date(snapshot_date) IS NULL THEN 'snapshot_date' END) AS failed_columns
FROM raw_rows
WHERE origin <> 'source1_daily' AND failed_columns <> ''
