WITH $positions, $lookups, $enriched
SELECT row_id, $position_columns, amount_eur, client_secured_ind, enterprise_size
FROM all_enriched WHERE origin = 'source1_daily'
