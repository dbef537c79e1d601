-- Each line of a trade document with its header's month and tax id, and the tax that it posts.
SELECT line.*, as_month(head.voucher_date) AS tax_month, head.gstin AS header_gstin,
    coalesce(COLUMNS('^posted_'), 0)
FROM voucher_rows AS line
JOIN header_rows AS head USING (voucher_type, header_row)
LEFT JOIN (
    SELECT voucher_type, row_id, sum(amount) FILTER (role = 'igst') AS posted_igst,
        sum(amount) FILTER (role = 'cgst') AS posted_cgst,
        sum(amount) FILTER (role = 'sgst') AS posted_sgst
    FROM tax_legs GROUP BY ALL
) AS taxes ON taxes.voucher_type = line.voucher_type AND taxes.row_id = line.row_id
WHERE line.voucher_type IN ('Sales', 'Purchase', 'Credit Note')
