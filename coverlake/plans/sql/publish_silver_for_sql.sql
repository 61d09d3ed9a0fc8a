WITH $positions, $lookups, $enriched, $silver,
documented(column_no, column_name, data_type) AS (
    VALUES (1, 'SourceSystem', 'string'), (2, 'ClientGroup', 'string'), (3, 'ClientNumber', 'int'),
           (4, 'OriginalAmount', 'double'), (5, 'OriginalCurrency', 'string'),
           (6, 'NumberOfEmployees', 'int'), (7, 'OnboardingDate', 'date'),
           (8, 'LoanCheck', 'string'), (9, 'Country', 'string'), (10, 'DiscountCheck', 'string'),
           (11, 'SnapshotDate', 'date'), (12, 'AmountEUR', 'double'),
           (13, 'ClientSecuredIND', 'boolean'), (14, 'EnterprizeSize', 'string'),
           (15, 'SecuredAmount', 'double')
),
cells AS (
    SELECT unnest(range(1, 16)) AS place, unnest(list_value(*COLUMNS(*))) AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM silver)
)
SELECT column_no, column_name, data_type, count(place) AS row_count,
       count(place) - count(cell) AS null_count,
       sum(CASE WHEN data_type IN ('int', 'double') THEN as_decimal(cell) END)::DOUBLE AS value_total
FROM documented LEFT JOIN cells ON place = column_no
GROUP BY ALL
