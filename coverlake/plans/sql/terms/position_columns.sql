source_system, client_group, client_number, original_amount, original_currency,
number_of_employees, onboarding_date, loan_check, country, discount_check, snapshot_date
