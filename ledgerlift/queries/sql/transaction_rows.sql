-- The rows of all six transaction tables, with the fields of a voucher under common names.
SELECT 'invoice_lines' AS source_table, 'Sales' AS voucher_type, 'SAL-' || invoice_id AS guid,
    invoice_number AS voucher_number, invoice_date AS voucher_date, customer_name AS party_name,
    notes AS narration, *
FROM clean_invoices
UNION ALL BY NAME
SELECT 'bill_lines' AS source_table, 'Purchase' AS voucher_type, 'PUR-' || bill_id AS guid,
    bill_number AS voucher_number, bill_date AS voucher_date, vendor_name AS party_name,
    vendor_notes AS narration, adjustment AS round_off, *
FROM clean_bills
UNION ALL BY NAME
SELECT 'credit_note_lines' AS source_table, 'Credit Note' AS voucher_type,
    'CRN-' || credit_notes_id AS guid, credit_note_number AS voucher_number,
    credit_note_date AS voucher_date, customer_name AS party_name, reason AS narration, *
FROM clean_credit_notes
UNION ALL BY NAME
SELECT 'customer_payments' AS source_table, 'Receipt' AS voucher_type,
    'RCP-' || customer_payment_id AS guid, payment_number AS voucher_number,
    payment_date AS voucher_date, customer_name AS party_name, description AS narration,
    * RENAME (amount AS total)
FROM clean_receipts
UNION ALL BY NAME
SELECT 'vendor_payments' AS source_table, 'Payment' AS voucher_type,
    'PAY-' || vendor_payment_id AS guid, payment_number AS voucher_number,
    payment_date AS voucher_date, vendor_name AS party_name, description AS narration,
    * RENAME (amount AS total)
FROM clean_payments
UNION ALL BY NAME
SELECT 'journal_lines' AS source_table, 'Journal' AS voucher_type, 'JRN-' || journal_number AS guid,
    journal_number AS voucher_number, journal_date AS voucher_date, notes AS narration, *
FROM clean_journals
