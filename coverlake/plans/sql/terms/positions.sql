-- The typed positions of the two extracts, of the daily feed, and those of the feed that stand.
raw_rows AS (
    SELECT 'source1' AS origin, * RENAME (data_source AS source_system), '' AS has_loan FROM source1
    UNION ALL BY NAME
    SELECT 'source2' AS origin, *, '' AS client_location, '' AS eligible_for_discount FROM source2
    UNION ALL BY NAME
    SELECT 'source1_daily' AS origin, * RENAME (data_source AS source_system), '' AS has_loan
    FROM source1_daily
),
all_positions AS (
    SELECT origin, row_id, received_at, client_number AS number_text, client_since,
           source_system,
           client_group,
           read_integer(raw.client_number) AS client_number,
           read_number(client_amount) AS original_amount,
           currency AS original_currency,
           read_integer(raw.number_of_employees) AS number_of_employees,
           read_date(client_since[1:10]) AS onboarding_date,
           has_loan[1:1] AS loan_check,
           client_location AS country,
           eligible_for_discount[1:1] AS discount_check,
           read_date(raw.snapshot_date) AS snapshot_date
    FROM raw_rows AS raw
),
sized AS (
    SELECT *, CASE WHEN number_of_employees < 100 THEN 'S'
                   WHEN number_of_employees < 1000 THEN 'M'
                   ELSE 'L' END AS enterprise_size
    FROM all_positions
),
positions AS (FROM sized WHERE origin <> 'source1_daily'),
daily AS (FROM sized WHERE origin = 'source1_daily'),
standing AS (
    FROM daily
    WHERE client_number IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_number, snapshot_date ORDER BY received_at DESC, row_id DESC) = 1
)
