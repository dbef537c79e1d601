-- The itemized ledger group of each account.
SELECT row_id, company_id,
    CASE
        WHEN kind IN ('Asset', 'Other Current Asset', 'Other Asset') THEN 'Current Assets'
        WHEN kind = 'Bank' THEN 'Bank Accounts'
        WHEN kind = 'Cash' THEN 'Cash-in-Hand'
        WHEN kind = 'Stock' THEN 'Stock-in-Hand'
        WHEN kind = 'Expense' THEN 'Indirect Expenses'
        WHEN kind IN ('Cost of Goods Sold', 'Stock Adjustment Account') THEN 'Direct Expenses'
        WHEN kind = 'Equity' THEN 'Capital Account'
        WHEN kind = 'Retained Earnings' THEN 'Reserves & Surplus'
        WHEN kind IN ('Income', 'Other Income') THEN 'Indirect Incomes'
        WHEN kind IN ('Liability', 'Other Current Liability', 'Other Liability')
            THEN 'Current Liabilities'
        WHEN kind = 'Account Receivable' THEN 'Sundry Debtors'
        WHEN kind = 'Account Payable' THEN 'Sundry Creditors'
        WHEN kind IN ('Fixed Asset', 'Long Term Asset') THEN 'Fixed Assets'
        WHEN kind IN ('Loan (Liability)', 'Long Term Liability') THEN 'Loans (Liability)'
        WHEN kind IN ('Cess', 'TDS Receivable', 'TDS Payable', 'CGST', 'SGST', 'IGST',
                      'Service Tax', 'Professional Tax', 'TCS', 'Advance Tax', 'Statutory')
            THEN 'Duties & Taxes'
        WHEN kind = 'Secured Loan' THEN 'Secured Loans'
        WHEN kind = 'Unsecured Loan' THEN 'Unsecured Loans'
        WHEN kind = 'Provisions' THEN 'Provisions'
        WHEN kind = 'Branch / Division' THEN 'Branch / Divisions'
        WHEN kind = 'Loan & Advance (Asset)' THEN 'Loans & Advances (Asset)'
        ELSE 'Suspense A/c'
    END AS parent_group
FROM (SELECT *, as_text(account_type) AS kind FROM account_chart)
