-- Positions of all three feeds with euro amounts and flags, leniently and strictly.
all_priced AS (
    SELECT sized.*, exchange_rate,
           CASE WHEN exchange_rate IS NULL THEN original_amount
                ELSE to_cents(original_amount * exchange_rate) END AS amount_eur
    FROM sized LEFT JOIN rates USING (original_currency, snapshot_date)
),
all_enriched AS (
    SELECT all_priced.*,
           CASE indicator WHEN 'Y' THEN true WHEN 'N' THEN false END AS client_secured_ind
    FROM all_priced LEFT JOIN flag_pairs USING (client_number)
),
all_strict AS (
    SELECT sized.*, client_secured_ind,
           CASE WHEN original_currency = 'EUR' THEN original_amount
                ELSE to_cents(original_amount * exchange_rate) END AS amount_eur
    FROM sized
    LEFT JOIN day_rates USING (original_currency, snapshot_date)
    LEFT JOIN agreed_flags USING (client_number)
),
priced AS (FROM all_priced WHERE origin <> 'source1_daily'),
enriched AS (FROM all_enriched WHERE origin <> 'source1_daily'),
strict_standing AS (FROM all_strict SEMI JOIN standing USING (origin, row_id)),
claims AS (
    SELECT client_group, client_number, count(*) AS row_count, sum(as_decimal(amount_eur)) AS claim
    FROM enriched WHERE client_secured_ind
    GROUP BY ALL
),
claimants AS (SELECT *, NULL AS cap_day, NULL AS precedence FROM enriched)
