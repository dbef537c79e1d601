-- Summary account ledgers.
SELECT row_id, company_id, ledger_name,
    CASE account_type
        WHEN 'Cash' THEN 'Cash-in-Hand'
        WHEN 'Bank' THEN 'Bank Accounts'
        WHEN 'Stock' THEN 'Stock-in-Hand'
        WHEN 'Other Current Asset' THEN 'Current Assets'
        WHEN 'Other Asset' THEN 'Current Assets'
        WHEN 'Fixed Asset' THEN 'Fixed Assets'
        WHEN 'Other Current Liability' THEN 'Current Liabilities'
        WHEN 'Other Liability' THEN 'Current Liabilities'
        WHEN 'Credit Card' THEN 'Bank OD A/c'
        WHEN 'Long Term Liability' THEN 'Loans (Liability)'
        WHEN 'Equity' THEN 'Capital Account'
        WHEN 'Income' THEN 'Direct Incomes'
        WHEN 'Other Income' THEN 'Indirect Incomes'
        WHEN 'Expense' THEN 'Direct Expenses'
        WHEN 'Cost of Goods Sold' THEN 'Purchase Accounts'
        WHEN 'Other Expense' THEN 'Indirect Expenses'
        ELSE 'Suspense A/c'
    END AS parent_group,
    false AS bill_wise,
    abs(nullif(opening_balance, 0)) || if(opening_balance > 0, ' Dr', ' Cr') AS opening_text
FROM clean_accounts
WHERE coalesce(ledger_name, '') NOT IN ('TDS Payable', 'TDS Receivable', 'Sales', 'Purchase')
