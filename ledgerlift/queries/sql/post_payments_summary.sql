-- The two legs of customer and vendor payments.
SELECT * FROM summary_legs WHERE voucher_type IN ('Receipt', 'Payment')
