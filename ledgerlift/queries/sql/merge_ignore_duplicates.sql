-- What an import that skips taken numbers does with each version.
SELECT company_id, invoice_id, exported_at, voucher_number,
    CASE WHEN voucher_number IS NULL THEN 'no_number'
        WHEN row_number() OVER claims = 1 THEN 'added' ELSE 'duplicate' END AS outcome,
    if(outcome = 'duplicate', first(invoice_id) OVER claims, NULL) AS kept_invoice_id
FROM version_headers
WINDOW claims AS (PARTITION BY company_id, voucher_number ORDER BY exported_at NULLS FIRST, row_id)
QUALIFY exported_at IS NOT NULL
