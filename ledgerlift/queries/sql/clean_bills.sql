-- Bill lines, typed, with their ledgers.
SELECT row_id, company_id, bill_id, as_text(bill_number) AS bill_number, as_date(COLUMNS('_date$')),
    as_text(COLUMNS('bill_status|^vendor_|^gst|_of_supply')),
    as_number(COLUMNS(['adjustment', 'total', 'balance'])),
    as_text(COLUMNS(['item_name', 'description'])), as_code(hsn_sac) AS hsn_sac,
    as_text(account) AS account, as_quantity(quantity) AS quantity,
    as_text(usage_unit) AS usage_unit, as_number(COLUMNS('^rate|item_total|^[csi]gst|cess')),
    coalesce(as_text(account), 'Purchase Account') AS purchase_ledger, 'Input CGST' AS cgst_ledger,
    'Input SGST' AS sgst_ledger, 'Input IGST' AS igst_ledger, 'Round Off' AS round_off_ledger
FROM bill_lines
