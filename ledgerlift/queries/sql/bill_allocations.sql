-- The bills that vouchers raise and settle.
SELECT voucher_type, header_row, company_id, voucher_date, party_name,
    if(voucher_type IN ('Sales', 'Purchase'), 'New Ref', 'Agst Ref') AS bill_type,
    coalesce(invoice_number, bill_number, associated_invoice_number) AS bill_name,
    coalesce(-amount_applied_to_invoice, bill_amount, -total) AS amount
FROM header_rows
WHERE bill_type = 'New Ref'
    OR (bill_name IS NOT NULL AND (voucher_type = 'Credit Note' OR amount <> 0))
