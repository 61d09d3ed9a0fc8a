WITH $positions,
compared AS (
    SELECT *, median(original_amount) OVER series AS median_amount, count(*) OVER series AS members
    FROM standing WHERE original_amount > 0
    WINDOW series AS (PARTITION BY client_number, original_currency)
)
SELECT row_id, client_number, snapshot_date, original_amount, median_amount,
       original_amount / median_amount AS ratio
FROM compared
WHERE members >= 5
  AND (as_decimal(original_amount) > 10 * as_decimal(median_amount)
       OR 10 * as_decimal(original_amount) < as_decimal(median_amount))
