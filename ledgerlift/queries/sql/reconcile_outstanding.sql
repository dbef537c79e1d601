-- Stated against migrated unpaid balances.
SELECT company_id, side, party_name, bill_name, sum(stated) AS source_balance,
    sum(outstanding) AS book_balance, source_balance - book_balance AS difference,
    CASE WHEN abs(difference) <= 0.01 THEN 'match' WHEN book_balance = 0 THEN 'only_source'
        WHEN source_balance = 0 THEN 'only_books' ELSE 'differs' END AS status
FROM (
    SELECT company_id, side, party_name, bill_name, 0 AS stated, outstanding FROM outstanding_bills
    UNION ALL
    SELECT company_id, if(voucher_type = 'Sales', 'receivable', 'payable'), party_name,
        voucher_number, balance, 0
    FROM header_rows WHERE voucher_type IN ('Sales', 'Purchase')
)
GROUP BY 1, 2, 3, 4
HAVING source_balance <> 0 OR book_balance <> 0
