-- Every non-null cell of the nine tables as a row.
SELECT source_table, row_id, column_name, company_id, as_text(cell) AS cell_text
FROM (
    UNPIVOT (
        SELECT 'account_chart' AS source_table, * FROM account_chart
        UNION ALL BY NAME SELECT 'customer_contacts' AS source_table, * FROM customer_contacts
        UNION ALL BY NAME SELECT 'vendor_contacts' AS source_table, * FROM vendor_contacts
        UNION ALL BY NAME SELECT 'invoice_lines' AS source_table, * FROM invoice_lines
        UNION ALL BY NAME SELECT 'bill_lines' AS source_table, * FROM bill_lines
        UNION ALL BY NAME SELECT 'credit_note_lines' AS source_table, * FROM credit_note_lines
        UNION ALL BY NAME SELECT 'customer_payments' AS source_table, * FROM customer_payments
        UNION ALL BY NAME SELECT 'vendor_payments' AS source_table, * FROM vendor_payments
        UNION ALL BY NAME SELECT 'journal_lines' AS source_table, * FROM journal_lines
    )
    ON COLUMNS(lambda c: NOT suffix(c, '_id') AND c <> 'source_table')
    INTO NAME column_name VALUE cell
)
