-- Invoices against their receipts.
SELECT company_id, party_name, bill_name, count(*) FILTER (voucher_type = 'Sales') AS invoices,
    count(*) FILTER (voucher_type = 'Receipt') AS receipts,
    sum(if(voucher_type = 'Sales', -amount, 0)) AS billed,
    sum(if(voucher_type = 'Receipt', -amount, 0)) AS received,
    max(voucher_date) FILTER (voucher_type = 'Receipt') AS last_receipt_date,
    CASE WHEN invoices = 0 THEN 'orphan' WHEN received < billed THEN 'open'
        WHEN received = billed THEN 'settled' ELSE 'overpaid' END AS status
FROM bill_allocations
WHERE voucher_type IN ('Sales', 'Receipt') AND party_name IS NOT NULL AND bill_name IS NOT NULL
GROUP BY 1, 2, 3
