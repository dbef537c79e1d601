-- Receipts per day and ledger.
SELECT company_id, payment_date AS voucher_date, deposit_ledger AS ledger, count(*) AS vouchers,
    sum(amount) AS received, max(amount) AS largest
FROM clean_receipts WHERE customer_payment_id IS NOT NULL
GROUP BY ALL
