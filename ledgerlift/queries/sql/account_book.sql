-- Each ledger's entries with a running balance.
SELECT voucher_type, header_row, leg_no, company_id, ledger, voucher_date,
    count(*) OVER so_far AS entry_no, book_amount,
    coalesce(opening_balance, 0) + sum(book_amount) OVER so_far AS running_balance
FROM postings_all LEFT JOIN merge_masters_combine USING (company_id, ledger)
WHERE ledger IS NOT NULL
WINDOW so_far AS (
    PARTITION BY company_id, ledger
    ORDER BY voucher_date NULLS LAST, voucher_type, header_row, leg_no
)
