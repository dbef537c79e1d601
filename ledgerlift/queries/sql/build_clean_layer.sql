-- Control figures of the nine clean tables.
SELECT company_id, source_table, count(*) AS row_count, count(*) FILTER (undated) AS undated_rows,
    sum(amount) AS control_total
FROM (
    SELECT company_id, 'account_chart', false, opening_balance FROM clean_accounts
    UNION ALL SELECT company_id, 'customer_contacts', false, opening_balance FROM clean_customers
    UNION ALL SELECT company_id, 'vendor_contacts', false, opening_balance FROM clean_vendors
    UNION ALL SELECT company_id, 'invoice_lines', invoice_date IS NULL, item_total
        FROM clean_invoices
    UNION ALL SELECT company_id, 'bill_lines', bill_date IS NULL, item_total FROM clean_bills
    UNION ALL SELECT company_id, 'credit_note_lines', credit_note_date IS NULL, item_total
        FROM clean_credit_notes
    UNION ALL SELECT company_id, 'customer_payments', payment_date IS NULL, amount
        FROM clean_receipts
    UNION ALL SELECT company_id, 'vendor_payments', payment_date IS NULL, amount FROM clean_payments
    UNION ALL SELECT company_id, 'journal_lines', journal_date IS NULL, debit FROM clean_journals
) AS clean (company_id, source_table, undated, amount)
GROUP BY ALL
