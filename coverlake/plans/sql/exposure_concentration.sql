WITH $positions, $lookups, $enriched,
totals AS (
    SELECT client_group, sum(as_decimal(amount_eur)) AS exposure
    FROM priced WHERE client_group IS NOT NULL
    GROUP BY ALL HAVING exposure > 0
)
SELECT client_group, row_number() OVER ranking AS rank_no, exposure::DOUBLE AS total_eur,
       exposure / sum(exposure) OVER () AS book_share,
       sum(exposure) OVER ranking / sum(exposure) OVER () AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY exposure DESC, client_group)
