-- The first master of each name.
SELECT * EXCLUDE (place) FROM master_rows
QUALIFY place = min(place) OVER (PARTITION BY company_id, ledger)
