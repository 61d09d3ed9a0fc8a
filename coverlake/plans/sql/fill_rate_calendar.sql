WITH $lookups,
calendar AS (
    SELECT original_currency,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM day_rates GROUP BY original_currency
),
filled AS (
    SELECT c.original_currency AS currency, calendar_date,
           arg_max(exchange_rate, snapshot_date) AS exchange_rate, max(snapshot_date) AS rate_date
    FROM calendar AS c
    JOIN day_rates AS r
        ON r.original_currency = c.original_currency AND snapshot_date <= calendar_date
    GROUP BY ALL
)
SELECT *, coalesce(exchange_rate > 2 * lag(exchange_rate) OVER by_day
                   OR exchange_rate < lag(exchange_rate) OVER by_day / 2, false) AS is_jump
FROM filled
WINDOW by_day AS (PARTITION BY currency ORDER BY calendar_date)
