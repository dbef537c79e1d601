-- The first master of each name, with the opening balances of all.
SELECT company_id, ledger, arg_min(COLUMNS(['source_kind', 'row_id', 'parent_group']), place),
    sum(opening_balance) AS opening_balance, count(*) AS merged_rows
FROM master_rows
GROUP BY company_id, ledger
