-- Each account's path, found by walking down from the accounts at which chains end.
WITH RECURSIVE accounts AS (
    SELECT company_id, ledger_name AS account_name, first(parent_account ORDER BY row_id) AS parent
    FROM clean_accounts WHERE ledger_name IS NOT NULL GROUP BY ALL
), reached AS (
    SELECT company_id, account_name, if(parent IS NULL, 'rooted', 'dangling') AS ending,
        [account_name] AS name_path
    FROM accounts
    ANTI JOIN (SELECT company_id, account_name AS parent FROM accounts) USING (company_id, parent)
    UNION ALL
    SELECT child.company_id, child.account_name, ending, list_append(name_path, child.account_name)
    FROM reached JOIN accounts AS child
        ON child.company_id = reached.company_id AND child.parent = reached.account_name
)
SELECT company_id, account_name, coalesce(ending, 'cycle') AS status, name_path[1] AS root_name,
    (len(name_path) - 1)::INT AS depth, name_path
FROM accounts LEFT JOIN reached USING (company_id, account_name)
