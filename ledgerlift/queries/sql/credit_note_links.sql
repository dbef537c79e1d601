-- Each credit note's link to its original invoice.
SELECT note.company_id, note.credit_notes_id, note.associated_invoice_number AS original_number,
    count(sale.row_id) AS match_count,
    if(match_count = 1, min(sale.invoice_id), NULL) AS invoice_id,
    CASE WHEN original_number IS NULL THEN 'unlinked'
        WHEN match_count = 0 THEN 'not_found'
        WHEN match_count > 1 THEN 'ambiguous'
        WHEN bool_or(note.customer_id <> sale.customer_id) THEN 'other_customer'
        WHEN bool_or(note.associated_invoice_date <> sale.invoice_date) THEN 'date_differs'
        ELSE 'ok' END AS status
FROM (FROM header_rows WHERE voucher_type = 'Credit Note') AS note
LEFT JOIN (FROM header_rows WHERE voucher_type = 'Sales') AS sale
    ON sale.company_id = note.company_id AND sale.invoice_number = note.associated_invoice_number
GROUP BY 1, 2, 3
