-- The outcome of each voucher that lacked a ledger, once those are mapped or created.
WITH again AS (
    SELECT voucher_type, header_row, count(*) FILTER (action = 'map_to_existing') AS mapped_legs,
        count(*) FILTER (action = 'create') AS created_legs,
        CASE WHEN bool_or(ledger IS NULL) THEN 'ledger_not_found'
            WHEN abs(sum(book_amount)) > 0.01 THEN 'unbalanced' END AS fault
    FROM postings_all LEFT JOIN suggest_missing_masters USING (company_id, ledger)
    GROUP BY 1, 2
), offered AS (
    SELECT *, row_number() OVER (
        PARTITION BY company_id, voucher_type, voucher_number, fault
        ORDER BY outcome <> 'imported', header_row) AS turn
    FROM guarded_import JOIN voucher_headers USING (voucher_type, header_row, company_id, guid)
    JOIN again USING (voucher_type, header_row)
    WHERE outcome IN ('imported', 'ledger_not_found')
)
SELECT voucher_type, header_row, company_id, guid, mapped_legs, created_legs,
    coalesce(fault, if(voucher_number IS NOT NULL AND turn > 1, 'duplicate', 'imported')) AS outcome
FROM offered
WHERE offered.outcome = 'ledger_not_found'
