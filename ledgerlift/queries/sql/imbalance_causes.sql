-- The difference of each unbalanced trade voucher, by cause.
SELECT *, shortfall - shipping - cess - round_off - unnamed_lines - unposted_tax AS unexplained
FROM (
    SELECT voucher_type, header_row, company_id, guid,
        if(voucher_type = 'Sales', book_difference, -book_difference) AS shortfall,
        coalesce(arg_min(shipping_charge, row_id), 0) AS shipping, sum(cess) AS cess,
        if(voucher_type = 'Credit Note', arg_min(round_off, row_id), 0) AS round_off,
        sum(if(item_name IS NULL, item_total, 0)) AS unnamed_lines,
        sum(igst + cgst + sgst) - if(voucher_type = 'Credit Note', -1, 1)
            * sum(posted_igst + posted_cgst + posted_sgst) AS unposted_tax
    FROM voucher_imbalance JOIN taxed_lines USING (voucher_type, header_row, company_id, guid)
    WHERE abs(book_difference) > 0.01
    GROUP BY 1, 2, 3, 4, 5
)
