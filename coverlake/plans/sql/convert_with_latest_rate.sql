WITH $positions, $lookups
SELECT row_id, p.original_currency, p.snapshot_date, r.snapshot_date AS rate_date, exchange_rate,
       CASE WHEN p.original_currency = 'EUR' THEN original_amount
            ELSE to_cents(original_amount * exchange_rate) END AS amount_eur
FROM positions AS p
LEFT JOIN day_rates AS r
    ON r.original_currency = p.original_currency AND r.original_currency <> 'EUR'
    AND r.snapshot_date <= p.snapshot_date
WHERE origin = 'source1'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY r.snapshot_date DESC) = 1
