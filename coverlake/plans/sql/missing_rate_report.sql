WITH $positions, $lookups,
unconverted AS (
    SELECT original_currency, snapshot_date, count(*) AS position_count,
           sum(as_decimal(original_amount))::DOUBLE AS original_total
    FROM positions
    ANTI JOIN (FROM rates WHERE exchange_rate IS NOT NULL) USING (original_currency, snapshot_date)
    WHERE original_currency IS DISTINCT FROM 'EUR'
    GROUP BY ALL
)
SELECT original_currency, snapshot_date,
       CASE WHEN original_currency IS NULL OR snapshot_date IS NULL THEN 'no_key'
            WHEN NOT EXISTS (FROM rates AS r WHERE r.original_currency = u.original_currency)
            THEN 'unknown_currency'
            WHEN NOT EXISTS (FROM rates AS r WHERE r.original_currency = u.original_currency
                                               AND r.snapshot_date = u.snapshot_date)
            THEN 'no_row_that_day'
            ELSE 'null_rate' END AS reason,
       position_count, original_total
FROM unconverted AS u
