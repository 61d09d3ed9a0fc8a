-- The headers and records of the archived CSV files, and the bronze tables that they give.
all_lines AS (
    SELECT 'source1_lines' AS origin, ',' AS sep, * FROM source1_lines
    UNION ALL SELECT 'rate_lines', ',', * FROM rate_lines
    UNION ALL SELECT 'flag_lines', ';', * FROM flag_lines
),
contents AS (
    SELECT *, rtrim(CASE WHEN line_no = min(line_no) OVER (PARTITION BY origin, file_name)
                         THEN regexp_replace(line_text, '^\x{FEFF}', '')
                         ELSE line_text END, chr(13)) AS content
    FROM all_lines
),
filled_lines AS (
    SELECT *,
           row_number() OVER (PARTITION BY origin, file_name ORDER BY line_no) = 1 AS is_header,
           [nullif(CASE WHEN field LIKE '_"%"' THEN field[3:-2] ELSE field[2:] END, '')
            FOR field IN regexp_extract_all(sep || content, sep || '("[^"]*"|[^' || sep || ']*)')
           ] AS fields
    FROM contents WHERE regexp_matches(content, '\S')
),
headers AS (
    SELECT origin, file_name, [lower(coalesce(field, '')) FOR field IN fields] AS names
    FROM filled_lines WHERE is_header
),
records AS (FROM filled_lines WHERE NOT is_header),
loaded_source1 AS (
    SELECT file_name, fields[1] AS row_id, fields[2] AS data_source, fields[3] AS client_group,
           fields[4] AS client_number, fields[5] AS client_amount, fields[6] AS currency,
           fields[7] AS number_of_employees, fields[8] AS client_location,
           fields[9] AS client_since, fields[10] AS eligible_for_discount,
           fields[11] AS snapshot_date
    FROM records WHERE origin = 'source1_lines'
),
loaded_rates AS (
    SELECT fields[1] AS row_id, fields[2] AS currency,
           read_number(fields[3]) AS exchange_rate, read_date(fields[4]) AS snapshot_date
    FROM records WHERE origin = 'rate_lines'
),
loaded_flags AS (
    SELECT DISTINCT read_integer(fields[1]) AS client_number, fields[2] AS client_secured_ind
    FROM records WHERE origin = 'flag_lines'
)
