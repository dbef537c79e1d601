-- The trial balance as one balanced journal per company.
WITH legs AS (
    SELECT company_id,
        if(parent_group IN ('Indirect Incomes', 'Direct Expenses', 'Indirect Expenses'),
            'result', 'carried') AS role,
        if(role = 'carried', ledger, NULL) AS carried, sum(closing_balance) AS amount
    FROM trial_balance WHERE ledger IS NOT NULL GROUP BY ALL
)
SELECT company_id, role, carried AS ledger, DATE '2025-01-01' AS voucher_date, amount
FROM (FROM legs UNION ALL SELECT company_id, 'difference', NULL, -sum(amount) FROM legs GROUP BY 1)
WHERE amount <> 0
