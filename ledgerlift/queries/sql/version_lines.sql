-- The lines of all invoices: the originals, without export time, and those of later exports.
SELECT row_id, company_id, invoice_id, exported_at, 'SAL-' || invoice_id AS guid,
    dense_rank() OVER (PARTITION BY company_id, invoice_id ORDER BY exported_at NULLS FIRST)
        AS version_no,
    as_text(COLUMNS(['invoice_number', 'customer_name', 'item_name', 'account'])),
    as_date(invoice_date) AS invoice_date, as_number(COLUMNS('round_off|total|^[csi]gst'))
FROM (SELECT DISTINCT * FROM invoice_feed UNION ALL BY NAME SELECT * FROM invoice_lines)
WHERE invoice_id IS NOT NULL
