-- The rows that the itemized migration skips or cannot post in full.
SELECT *, reason LIKE 'blank%' AS skipped
FROM (
    SELECT 'account_chart', row_id, 'blank_name', company_id
        FROM clean_accounts WHERE ledger_name IS NULL
    UNION ALL SELECT 'customer_contacts', row_id, 'blank_name', company_id
        FROM clean_customers WHERE party_name IS NULL
    UNION ALL SELECT 'vendor_contacts', row_id, 'blank_name', company_id
        FROM clean_vendors WHERE party_name IS NULL
    UNION ALL SELECT source_table, row_id, 'blank_key', company_id
        FROM transaction_rows WHERE guid IS NULL
    UNION ALL SELECT source_table, row_id, 'no_date', company_id
        FROM header_rows WHERE voucher_date IS NULL
    UNION ALL SELECT 'journal_lines', row_id, 'negative_side', company_id
        FROM clean_journals WHERE least(debit, credit) < 0
) AS rejects (source_table, row_id, reason, company_id)
