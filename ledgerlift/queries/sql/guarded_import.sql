-- The outcome of each voucher in a validating import.
WITH validated AS (
    SELECT *,
        CASE WHEN voucher_date IS NULL THEN 'invalid_date' WHEN net IS NULL THEN 'no_legs'
            WHEN astray THEN 'ledger_not_found' WHEN abs(net) > 0.01 THEN 'unbalanced' END AS fault
    FROM voucher_headers LEFT JOIN (
        SELECT voucher_type, header_row, sum(book_amount) AS net, bool_or(row_id IS NULL) AS astray
        FROM postings_all LEFT JOIN merge_masters_combine USING (company_id, ledger) GROUP BY ALL
    ) USING (voucher_type, header_row)
)
SELECT voucher_type, header_row, company_id, guid,
    CASE WHEN fault IS NOT NULL THEN fault
        WHEN voucher_number IS NOT NULL AND header_row > min(header_row) OVER (
            PARTITION BY company_id, voucher_type, voucher_number, fault) THEN 'duplicate'
        ELSE 'imported' END AS outcome
FROM validated
