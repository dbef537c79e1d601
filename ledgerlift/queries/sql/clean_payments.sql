-- Vendor payments, typed, with the ledger that paid each.
SELECT row_id, company_id, vendor_payment_id, as_text(payment_number) AS payment_number,
    as_date(payment_date) AS payment_date,
    as_text(COLUMNS(['vendor_name', 'payment_mode', 'description', 'paid_through'])),
    as_number(COLUMNS(['amount', 'unused_amount'])), as_text(bill_number) AS bill_number,
    as_date(bill_date) AS bill_date, as_number(COLUMNS(['bill_amount', 'withholding_tax_amount'])),
    coalesce(as_text(paid_through), 'Cash-in-Hand') AS paid_through_ledger
FROM vendor_payments
