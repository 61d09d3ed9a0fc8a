WITH $files,
measured AS (
    SELECT *, len(fields) - CASE origin WHEN 'source1_lines' THEN 11
                                        WHEN 'rate_lines' THEN 4 ELSE 2 END AS surplus
    FROM records
)
SELECT origin, file_name, line_no,
       CASE WHEN surplus < 0 THEN 'too_few_fields'
            WHEN surplus > 0 THEN 'too_many_fields'
            WHEN origin = 'rate_lines' AND fields[3] IS NOT NULL AND read_number(fields[3]) IS NULL
              OR origin = 'rate_lines' AND fields[4] IS NOT NULL AND read_date(fields[4]) IS NULL
              OR origin = 'flag_lines' AND fields[1] IS NOT NULL AND read_integer(fields[1]) IS NULL
            THEN 'bad_value' END AS reason,
       line_text
FROM measured
WHERE reason IS NOT NULL
