-- Credit note lines, typed, with their ledgers.
SELECT row_id, company_id, credit_notes_id, as_text(credit_note_number) AS credit_note_number,
    as_date(credit_note_date) AS credit_note_date,
    as_text(credit_note_status) AS credit_note_status, customer_id,
    as_text(COLUMNS('customer_name|^gst|^supplier|place_of|_(address|street2|state|country)$')),
    as_text(associated_invoice_number) AS associated_invoice_number,
    as_date(associated_invoice_date) AS associated_invoice_date, as_text(reason) AS reason,
    as_number(COLUMNS(['round_off', 'total'])),
    as_text(COLUMNS(['item_name', 'item_desc'])), as_code(hsn_sac) AS hsn_sac,
    as_text(account) AS account, as_quantity(quantity) AS quantity,
    as_text(usage_unit) AS usage_unit,
    as_number(COLUMNS('item_price|item_total|^[csi]gst|cess')),
    coalesce(as_text(account), 'Sales Returns') AS return_ledger, 'Output CGST' AS cgst_ledger,
    'Output SGST' AS sgst_ledger, 'Output IGST' AS igst_ledger
FROM credit_note_lines
