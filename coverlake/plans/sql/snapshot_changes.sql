WITH $positions,
steps AS (
    SELECT snapshot_date AS later_day,
           lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier_day
    FROM (SELECT DISTINCT snapshot_date FROM standing)
    QUALIFY earlier_day IS NOT NULL
),
earlier AS (FROM standing JOIN steps ON snapshot_date = earlier_day),
later AS (FROM standing JOIN steps ON snapshot_date = later_day)
SELECT later_day AS snapshot_date, client_number, earlier_day AS previous_date,
       CASE WHEN a.row_id IS NULL THEN 'added'
            WHEN b.row_id IS NULL THEN 'removed'
            WHEN a.client_group IS DISTINCT FROM b.client_group
              OR a.original_amount IS DISTINCT FROM b.original_amount
              OR a.original_currency IS DISTINCT FROM b.original_currency
            THEN 'changed' END AS change_kind,
       a.original_amount AS old_amount, b.original_amount AS new_amount
FROM earlier AS a FULL JOIN later AS b USING (client_number, later_day, earlier_day)
WHERE change_kind IS NOT NULL
