-- The trial balance at the end of 2024.
SELECT company_id, ledger, coalesce(masters.parent_group, 'Suspense A/c') AS parent_group,
    masters.row_id IS NOT NULL AS has_master,
    coalesce(masters.opening_balance, 0) AS opening_balance,
    coalesce(debits, 0) AS debit, coalesce(credits, 0) AS credit,
    coalesce(masters.opening_balance, 0) + debit - credit AS closing_balance
FROM merge_masters_combine AS masters FULL JOIN (
    SELECT company_id, ledger, sum(book_amount) FILTER (book_amount > 0) AS debits,
        -sum(book_amount) FILTER (book_amount < 0) AS credits
    FROM postings_all WHERE voucher_date <= DATE '2024-12-31' GROUP BY ALL
) USING (company_id, ledger)
