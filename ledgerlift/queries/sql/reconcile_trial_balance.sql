-- The source's trial balance against that of the imported vouchers.
WITH target AS (
    SELECT company_id, ledger, sum(opening_balance) AS target_balance
    FROM (
        SELECT company_id, ledger, opening_balance FROM merge_masters_combine
        UNION ALL
        SELECT company_id, ledger, book_amount
        FROM postings_all JOIN guarded_import USING (voucher_type, header_row, company_id)
        WHERE outcome = 'imported' AND voucher_date <= DATE '2024-12-31'
    )
    GROUP BY ALL
)
SELECT company_id, ledger, closing_balance AS source_balance, target_balance,
    coalesce(source_balance, 0) - coalesce(target_balance, 0) AS difference,
    CASE WHEN target_balance IS NULL THEN 'only_source'
        WHEN source_balance IS NULL THEN 'only_target'
        WHEN abs(difference) > 0.01 THEN 'differs' ELSE 'match' END AS status
FROM trial_balance FULL JOIN target USING (company_id, ledger)
