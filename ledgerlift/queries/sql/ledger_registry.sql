-- The ledgers that each summary voucher file creates.
SELECT company_id, voucher_type, ledger,
    CASE WHEN voucher_type = 'Journal' THEN 'Suspense A/c'
        WHEN voucher_type IN ('Sales', 'Credit Note') AND ledger = 'Sales' THEN 'Sales Accounts'
        WHEN voucher_type = 'Purchase' AND ledger = 'Purchase' THEN 'Purchase Accounts'
        WHEN voucher_type IN ('Receipt', 'Payment') AND ledger = 'Bank' THEN 'Bank Accounts'
        WHEN voucher_type IN ('Purchase', 'Payment') THEN 'Sundry Creditors'
        ELSE 'Sundry Debtors' END AS parent_group,
    parent_group LIKE 'Sundry %' AS bill_wise, provided IS NULL AS is_new
FROM (
    SELECT company_id, voucher_type, ledger FROM summary_legs
    UNION SELECT company_id, 'Journal', account FROM clean_journals WHERE journal_number IS NOT NULL
) LEFT JOIN (
    SELECT company_id, ledger_name AS ledger, true AS provided FROM account_ledgers_summary
    UNION SELECT company_id, ledger_name, true FROM party_ledgers_summary
) USING (company_id, ledger)
WHERE ledger IS NOT NULL
