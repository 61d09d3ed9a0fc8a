WITH $positions, $lookups,
numbered AS (SELECT *, row_number() OVER () AS position_no FROM positions),
multiplied AS (
    SELECT position_no, original_currency, as_decimal(original_amount) AS amount, count(*) AS copies
    FROM numbered
    LEFT JOIN rates USING (original_currency, snapshot_date)
    LEFT JOIN flag_pairs USING (client_number)
    GROUP BY ALL
)
SELECT original_currency,
       count(*) AS input_rows, sum(amount)::DOUBLE AS input_total,
       sum(copies)::BIGINT AS silver_rows, sum(amount * copies)::DOUBLE AS silver_total,
       count(*) FILTER (copies > 1) AS multiplied_positions,
       sum(copies) = count(*) AS balanced
FROM multiplied
GROUP BY ALL
