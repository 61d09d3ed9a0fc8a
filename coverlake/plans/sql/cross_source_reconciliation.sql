WITH $positions,
newest AS (
    FROM positions
    QUALIFY row_number() OVER (
        PARTITION BY origin, client_number
        ORDER BY snapshot_date DESC, source_system DESC, client_group DESC, original_amount DESC,
                 original_currency DESC, number_of_employees DESC, onboarding_date DESC) = 1
)
SELECT client_number, a.client_group AS group1, b.client_group AS group2,
       a.original_amount AS amount1, b.original_amount AS amount2,
       concat_ws(',',
           if(a.client_group IS DISTINCT FROM b.client_group, 'client_group', NULL),
           if(a.original_amount IS DISTINCT FROM b.original_amount, 'original_amount', NULL),
           if(a.original_currency IS DISTINCT FROM b.original_currency, 'original_currency', NULL),
           if(a.number_of_employees IS DISTINCT FROM b.number_of_employees,
              'number_of_employees', NULL),
           if(a.onboarding_date IS DISTINCT FROM b.onboarding_date, 'onboarding_date', NULL)
       ) AS differing
FROM newest AS a JOIN newest AS b USING (client_number)
WHERE a.origin = 'source1' AND b.origin = 'source2'
