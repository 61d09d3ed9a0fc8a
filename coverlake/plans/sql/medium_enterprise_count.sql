WITH $positions, $lookups, $enriched
SELECT count(*) AS medium_count FROM enriched WHERE number_of_employees BETWEEN 100 AND 999
