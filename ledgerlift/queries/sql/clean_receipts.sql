-- Customer payments, typed, with the ledger that received each.
SELECT row_id, company_id, customer_payment_id, as_text(payment_number) AS payment_number,
    as_date(payment_date) AS payment_date, customer_id,
    as_text(COLUMNS(['customer_name', 'payment_mode', 'description', 'deposit_to'])),
    as_number(COLUMNS(['amount', 'unused_amount'])), as_text(invoice_number) AS invoice_number,
    as_date(invoice_date) AS invoice_date,
    as_number(COLUMNS(['amount_applied_to_invoice', 'withholding_tax_amount'])),
    coalesce(as_text(deposit_to), 'Cash-in-Hand') AS deposit_ledger
FROM customer_payments
