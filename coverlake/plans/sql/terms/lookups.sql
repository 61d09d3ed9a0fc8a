-- The lookups as listed, reduced to one value per key, and the changes to the indicators.
rates AS (
    SELECT row_id AS rate_row, currency AS original_currency, snapshot_date,
           CASE WHEN abs(listed.exchange_rate) < 1e15 THEN listed.exchange_rate END AS exchange_rate
    FROM exchange_rates AS listed
),
day_rates AS (
    SELECT original_currency, snapshot_date, arg_max(exchange_rate, rate_row) AS exchange_rate
    FROM rates
    WHERE exchange_rate > 0 AND original_currency IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
),
flag_rows AS (
    SELECT read_integer(listed.client_number) AS client_number, client_secured_ind AS indicator
    FROM secured_flags AS listed
),
flag_pairs AS (SELECT DISTINCT * FROM flag_rows WHERE client_number IS NOT NULL),
agreed_flags AS (
    SELECT client_number, min(indicator) = 'Y' AS client_secured_ind
    FROM flag_pairs WHERE indicator IN ('Y', 'N')
    GROUP BY client_number HAVING count(*) = 1
),
valid_changes AS (
    FROM (SELECT DISTINCT change_id, read_integer(log.client_number) AS client_number,
                 client_secured_ind AS indicator, change_type, changed_at
          FROM flag_changes AS log)
    WHERE client_number IS NOT NULL AND change_type IN ('U', 'D') AND changed_at IS NOT NULL
),
last_changes AS (
    FROM valid_changes
    QUALIFY row_number() OVER (
        PARTITION BY client_number ORDER BY changed_at DESC, change_id DESC) = 1
)
