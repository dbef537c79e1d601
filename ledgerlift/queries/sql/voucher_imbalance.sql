-- Vouchers whose legs do not add up to zero.
SELECT voucher_type, header_row, company_id, guid, count(*) AS legs,
    sum(amount) AS file_difference, sum(book_amount) AS book_difference
FROM postings_all
GROUP BY ALL
HAVING abs(file_difference) > 0.01 OR abs(book_difference) > 0.01
