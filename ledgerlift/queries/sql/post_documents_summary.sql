-- The two legs of invoices, bills and credit notes.
SELECT * FROM summary_legs WHERE voucher_type NOT IN ('Receipt', 'Payment')
