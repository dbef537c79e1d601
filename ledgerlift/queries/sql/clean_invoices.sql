-- Invoice lines, typed, with their ledgers.
SELECT row_id, company_id, invoice_id, as_text(invoice_number) AS invoice_number,
    as_date(COLUMNS('_date$')), as_text(invoice_status) AS invoice_status, customer_id,
    as_text(COLUMNS('customer_name|^gst|^supplier|place_of|_(address|street2|state|country)$')),
    as_text(notes) AS notes,
    as_number(COLUMNS(['shipping_charge', 'round_off', 'total', 'balance'])),
    as_text(COLUMNS(['item_name', 'item_desc'])), as_code(hsn_sac) AS hsn_sac,
    as_text(account) AS account, as_quantity(quantity) AS quantity,
    as_text(usage_unit) AS usage_unit,
    as_number(COLUMNS('item_price|item_total|^[csi]gst|cess')),
    coalesce(as_text(account), 'Sales Account') AS sales_ledger, 'Output CGST' AS cgst_ledger,
    'Output SGST' AS sgst_ledger, 'Output IGST' AS igst_ledger, 'Round Off' AS round_off_ledger
FROM invoice_lines
