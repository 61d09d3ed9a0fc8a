WITH $positions, $lookups, $enriched,
served AS (
    FROM all_strict
    WHERE origin = 'source1_daily' AND client_secured_ind AND snapshot_date IS NOT NULL
      AND amount_eur > 0
    QUALIFY row_number() OVER (
        PARTITION BY client_group, snapshot_date, client_number ORDER BY received_at, row_id) = 1
)
SELECT row_id, client_group, snapshot_date, client_number, amount_eur,
       least(amount_eur, greatest(0, 500000 - coalesce(sum(as_decimal(amount_eur)) OVER (
           PARTITION BY client_group, snapshot_date ORDER BY received_at, row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::DOUBLE) AS secured_amount
FROM served
