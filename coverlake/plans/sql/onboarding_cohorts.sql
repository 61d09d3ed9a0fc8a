WITH $positions
SELECT year(onboarding_date)::INT AS onboarding_year,
       count(DISTINCT client_number) AS client_count,
       count(*) FILTER (enterprise_size = 'S') AS small_count,
       count(*) FILTER (enterprise_size = 'M') AS medium_count,
       count(*) FILTER (enterprise_size = 'L') AS large_count,
       median(number_of_employees::DOUBLE) AS median_employees,
       count(*) FILTER (loan_check = 'Y')
           / nullif(count(*) FILTER (loan_check IN ('Y', 'N')), 0) AS loan_share,
       count(*) FILTER (discount_check = 'Y')
           / nullif(count(*) FILTER (discount_check IN ('Y', 'N')), 0) AS discount_share
FROM positions
GROUP BY ALL
