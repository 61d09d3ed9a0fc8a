WITH $positions, $lookups,
paired AS (
    SELECT snapshot_date, original_currency, original_amount AS amount, exchange_rate AS rate,
           lag(original_currency) OVER by_day AS old_currency,
           lag(original_amount) OVER by_day AS old_amount,
           lag(exchange_rate) OVER by_day AS old_rate
    FROM standing LEFT JOIN day_rates USING (original_currency, snapshot_date)
    WINDOW by_day AS (PARTITION BY client_number ORDER BY snapshot_date)
)
SELECT snapshot_date, original_currency, count(*) AS pair_count,
       fsum(old_amount * old_rate) AS opening_eur,
       fsum(old_amount * (rate - old_rate)) AS rate_effect_eur,
       fsum((amount - old_amount) * rate) AS amount_effect_eur,
       fsum(amount * rate) AS closing_eur
FROM paired
WHERE original_currency = old_currency AND amount + rate + old_amount + old_rate IS NOT NULL
GROUP BY ALL
