-- The trial balance rolled up into statements.
SELECT company_id,
    CASE grouping(report_name, nature, parent_group)
        WHEN 0 THEN 'group' WHEN 1 THEN 'nature' WHEN 3 THEN 'report' ELSE 'company'
    END AS total_level,
    report_name, nature, parent_group, count(*) AS ledgers, sum(closing_balance) AS balance
FROM (
    SELECT *,
        CASE WHEN parent_group = 'Indirect Incomes' THEN 'income'
            WHEN parent_group IN ('Direct Expenses', 'Indirect Expenses') THEN 'expense'
            WHEN parent_group IN ('Current Assets', 'Bank Accounts', 'Cash-in-Hand',
                'Stock-in-Hand', 'Fixed Assets', 'Sundry Debtors', 'Loans & Advances (Asset)')
                THEN 'asset'
            ELSE 'liability' END AS nature,
        if(nature IN ('income', 'expense'), 'profit_and_loss', 'balance_sheet') AS report_name
    FROM trial_balance
)
GROUP BY company_id, ROLLUP (report_name, nature, parent_group)
