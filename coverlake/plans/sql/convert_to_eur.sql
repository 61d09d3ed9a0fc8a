WITH $positions, $lookups, $enriched
SELECT row_id, original_amount, original_currency, snapshot_date, exchange_rate, amount_eur
FROM priced WHERE origin = 'source1'
