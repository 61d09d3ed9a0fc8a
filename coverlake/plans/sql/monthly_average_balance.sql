WITH $positions, $lookups,
spans AS (
    SELECT DISTINCT client_number, date_trunc('month', snapshot_date)::DATE AS month_start,
           min(snapshot_date) OVER client AS first_day, max(snapshot_date) OVER client AS final_day
    FROM standing WINDOW client AS (PARTITION BY client_number)
),
days AS (
    SELECT client_number, month_start, month_start + step::INT AS snapshot_date
    FROM spans, range(31) AS steps(step)
    WHERE month_start + step::INT BETWEEN first_day AND least(final_day, last_day(month_start))
),
held AS (
    SELECT days.*, original_amount, original_currency
    FROM days ASOF JOIN standing USING (client_number, snapshot_date)
),
valued AS (
    SELECT held.*,
           original_amount * CASE WHEN held.original_currency = 'EUR' THEN 1 ELSE exchange_rate END
               AS balance
    FROM held ASOF LEFT JOIN day_rates USING (original_currency, snapshot_date)
)
SELECT client_number, month_start, count(*)::INT AS day_count, count(balance)::INT AS valued_days,
       favg(balance) AS average_eur, last(balance ORDER BY snapshot_date) AS closing_eur
FROM valued
GROUP BY ALL
