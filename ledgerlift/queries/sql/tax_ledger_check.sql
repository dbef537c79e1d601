-- Each company's six tax ledgers, their masters and their legs.
SELECT company_id, ledger, parent_group, account_type,
    CASE WHEN parent_group IS NULL THEN 'missing'
        WHEN parent_group <> 'Duties & Taxes' THEN 'wrong_group'
        WHEN account_type IS DISTINCT FROM right(ledger, 4) THEN 'wrong_tax_type'
        ELSE 'ok' END AS status,
    coalesce(legs, 0) AS legs, coalesce(net_amount, 0) AS net_amount
FROM (
    SELECT company_id, unnest(['Output CGST', 'Output SGST', 'Output IGST', 'Input CGST',
        'Input SGST', 'Input IGST']) AS ledger
    FROM known_companies
)
LEFT JOIN merge_masters_combine USING (company_id, ledger)
LEFT JOIN (
    SELECT 'account' AS source_kind, row_id, as_text(account_type) AS account_type
    FROM account_chart
) USING (source_kind, row_id)
LEFT JOIN (
    SELECT company_id, ledger, count(*) AS legs, sum(book_amount) AS net_amount
    FROM postings_all GROUP BY ALL
) USING (company_id, ledger)
