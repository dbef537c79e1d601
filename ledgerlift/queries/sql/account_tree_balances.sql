-- Closing balances summed over each account's subtree.
SELECT top.company_id, top.account_name,
    sum(closing_balance) FILTER (member.account_name = top.account_name) AS own_balance,
    count(*) AS subtree_accounts, sum(closing_balance) AS subtree_balance
FROM account_hierarchy AS top
JOIN account_hierarchy AS member ON member.company_id = top.company_id
    AND (member.account_name = top.account_name OR top.account_name IN member.name_path)
JOIN trial_balance AS balances
    ON balances.company_id = member.company_id AND balances.ledger = member.account_name
GROUP BY 1, 2
