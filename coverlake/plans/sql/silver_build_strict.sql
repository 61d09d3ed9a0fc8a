WITH $positions, $lookups, $enriched,
asked AS (
    SELECT *, CASE WHEN client_secured_ind AND amount_eur > 0 THEN amount_eur ELSE 0 END AS wanted
    FROM all_strict WHERE origin <> 'source1_daily'
)
SELECT $position_columns, amount_eur, client_secured_ind, enterprise_size,
       least(wanted, greatest(0, 500000 - coalesce(sum(as_decimal(wanted)) OVER (
           PARTITION BY client_group
           ORDER BY client_number NULLS FIRST, source_system NULLS FIRST,
                    original_amount NULLS FIRST, original_currency NULLS FIRST,
                    number_of_employees NULLS FIRST, onboarding_date NULLS FIRST,
                    loan_check NULLS FIRST, country NULLS FIRST, discount_check NULLS FIRST,
                    snapshot_date NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::DOUBLE) AS secured_amount
FROM asked
