-- The last master of each name.
SELECT * EXCLUDE (place) FROM master_rows
QUALIFY place = max(place) OVER (PARTITION BY company_id, ledger)
