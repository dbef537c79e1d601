-- Ledgers without a master.
SELECT company_id, ledger, count(*) AS legs, count(DISTINCT (voucher_type, header_row)) AS vouchers,
    sum(book_amount) AS net_amount, min(voucher_date) AS first_date
FROM postings_all ANTI JOIN master_rows USING (company_id, ledger)
GROUP BY ALL
