WITH $positions,
described AS (
    SELECT snapshot_date, original_currency, country, enterprise_size,
           length(trunc(abs(original_amount))::BIGINT::VARCHAR)::VARCHAR AS amount_digits
    FROM daily WHERE snapshot_date IS NOT NULL
),
counts AS (
    SELECT snapshot_date, attribute, value, count(*) AS n
    FROM described UNPIVOT INCLUDE NULLS (
        value FOR attribute IN (original_currency, country, enterprise_size, amount_digits))
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY attribute, snapshot_date) AS own_share,
           sum(n) OVER (PARTITION BY attribute, value) / sum(n) OVER (PARTITION BY attribute)
               AS usual_share
    FROM counts
)
SELECT snapshot_date, attribute, sum(n)::BIGINT AS position_count,
       1 - sum(least(own_share, usual_share)) AS drift
FROM shares
GROUP BY ALL
