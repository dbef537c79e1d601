-- Itemized account ledgers.
SELECT row_id, company_id, ledger_name, parent_group, opening_balance, 'Rupees' AS currency,
    bill_wise, is_cash, is_bank, cost_centres, description
FROM clean_accounts
LEFT JOIN (
    VALUES ('Bank', false, false, true, NULL), ('Cash', false, true, false, NULL),
        ('Account Receivable', true, NULL, NULL, false),
        ('Account Payable', true, NULL, NULL, false)
) AS flags (account_type, bill_wise, is_cash, is_bank, cost_centres) USING (account_type)
WHERE ledger_name IS NOT NULL
