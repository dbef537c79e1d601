-- The chart of accounts, typed and grouped.
SELECT row_id, company_id, account_id, as_text(account_name) AS ledger_name,
    as_code(account_code) AS account_code, as_text(COLUMNS(['description', 'account_type'])),
    parent_group, as_text(COLUMNS(['account_status', 'currency', 'parent_account'])),
    as_number(opening_balance) AS opening_balance
FROM account_chart JOIN map_account_groups USING (row_id, company_id)
