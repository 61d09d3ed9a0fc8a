WITH $positions, $lookups,
valued AS (
    SELECT client_group, standing.snapshot_date, client_secured_ind,
           CASE WHEN standing.original_currency = 'EUR' THEN original_amount
                ELSE to_cents(original_amount * exchange_rate) END AS amount_eur
    FROM standing
    ASOF LEFT JOIN day_rates USING (original_currency, snapshot_date)
    LEFT JOIN agreed_flags USING (client_number)
),
days AS (
    SELECT client_group, snapshot_date,
           coalesce(sum(as_decimal(amount_eur)) FILTER (client_secured_ind), 0) AS claim
    FROM valued GROUP BY ALL
),
over_cap AS (FROM days WHERE claim > 500000),
calm_days AS (
    SELECT client_group, snapshot_date
    FROM (SELECT DISTINCT client_group FROM over_cap), (SELECT DISTINCT snapshot_date FROM days)
    EXCEPT SELECT client_group, snapshot_date FROM over_cap
),
breaches AS (
    SELECT *, (SELECT min(later.snapshot_date) FROM calm_days AS later
               WHERE later.client_group IS NOT DISTINCT FROM over_cap.client_group
                 AND later.snapshot_date > over_cap.snapshot_date) AS ended_on
    FROM over_cap
)
SELECT client_group, min(snapshot_date) AS started_on, ended_on, count(*) AS snapshot_count,
       (max(claim) - 500000)::DOUBLE AS peak_excess_eur
FROM breaches
GROUP BY client_group, ended_on
