-- The two legs of every summary voucher but journals. A leg without contra ledger is the party's.
WITH vouchers AS (
    SELECT * FROM header_rows WHERE voucher_type IN ('Sales', 'Purchase', 'Credit Note')
    UNION ALL SELECT *, row_id FROM transaction_rows WHERE voucher_type IN ('Receipt', 'Payment')
), legs (voucher_type, leg_no, contra, is_debit) AS (
    VALUES ('Sales', 1, NULL, true), ('Sales', 2, 'Sales', false),
        ('Purchase', 1, NULL, false), ('Purchase', 2, 'Purchase', true),
        ('Credit Note', 1, 'Sales', true), ('Credit Note', 2, NULL, false),
        ('Receipt', 1, 'Bank', true), ('Receipt', 2, NULL, false),
        ('Payment', 1, NULL, true), ('Payment', 2, 'Bank', false)
)
SELECT voucher_type, header_row, leg_no, company_id, voucher_date,
    coalesce(contra, names.party_name, vendor_name) AS ledger, is_debit,
    if(is_debit, -total, total) AS amount,
    if(contra IS NULL, if(voucher_type IN ('Sales', 'Purchase'), 'New Ref', 'Agst Ref'), NULL)
        AS bill_type,
    if(contra IS NULL, coalesce(invoice_number, bill_number, credit_note_number), NULL) AS bill_name
FROM vouchers JOIN legs USING (voucher_type)
LEFT JOIN resolve_party_names AS names USING (voucher_type, header_row, company_id)
