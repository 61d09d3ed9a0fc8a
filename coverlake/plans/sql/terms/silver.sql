-- The cap rule over the claimants, with one cap per group and cap_day.
running AS (
    SELECT *,
           sum(as_decimal(amount_eur)) OVER (queue RANGE UNBOUNDED PRECEDING) AS through,
           sum(as_decimal(amount_eur)) OVER (queue RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
               AS below,
           row_number() OVER (
               PARTITION BY client_group, cap_day, client_secured_ind, client_number
               ORDER BY precedence, source_system NULLS FIRST, original_amount NULLS FIRST,
                        original_currency NULLS FIRST, number_of_employees NULLS FIRST,
                        onboarding_date NULLS FIRST, loan_check NULLS FIRST, country NULLS FIRST,
                        discount_check NULLS FIRST, snapshot_date NULLS FIRST,
                        amount_eur NULLS FIRST
           ) AS place
    FROM claimants
    WINDOW queue AS (
        PARTITION BY client_group, cap_day, client_secured_ind ORDER BY client_number NULLS FIRST)
),
allocated AS (
    SELECT *, CASE WHEN client_secured_ind IS NOT TRUE OR through IS NULL THEN 0
                   WHEN through <= 500000 THEN amount_eur
                   WHEN place = 1 THEN greatest(0, 500000 - coalesce(below, 0))::VARCHAR::DOUBLE
                   ELSE 0 END AS secured_amount
    FROM running
),
silver AS (
    SELECT source_system, client_group, client_number, original_amount, original_currency,
           number_of_employees, onboarding_date, loan_check, country, discount_check, snapshot_date,
           amount_eur, client_secured_ind, enterprise_size, secured_amount
    FROM allocated
)
