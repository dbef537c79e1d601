-- Vouchers per company, day and type.
SELECT company_id, voucher_date, voucher_type, count(*) AS vouchers, sum(amount) AS voucher_value,
    coalesce(sum(debits), 0) AS debit, coalesce(sum(credits), 0) AS credit
FROM voucher_headers LEFT JOIN (
    SELECT voucher_type, header_row, sum(book_amount) FILTER (book_amount > 0) AS debits,
        -sum(book_amount) FILTER (book_amount < 0) AS credits
    FROM postings_all GROUP BY ALL
) USING (voucher_type, header_row)
GROUP BY ALL
