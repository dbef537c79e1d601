-- Payments with several rows, or with more applied than paid.
SELECT voucher_type, company_id, coalesce(customer_payment_id, vendor_payment_id) AS payment_id,
    count(*) AS row_count, first(total ORDER BY row_id) AS paid, sum(total) AS booked,
    sum(CASE WHEN invoice_number IS NOT NULL THEN amount_applied_to_invoice
        WHEN bill_number IS NOT NULL THEN bill_amount ELSE 0 END) AS allocated,
    allocated - paid > 0.01 AS over_allocated
FROM voucher_rows
WHERE voucher_type IN ('Receipt', 'Payment')
GROUP BY voucher_type, company_id, payment_id
HAVING row_count > 1 OR over_allocated
