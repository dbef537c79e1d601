-- Monthly return figures per tax id and rate.
SELECT company_id, if(voucher_type = 'Purchase', 'inward', 'outward') AS direction, tax_month,
    header_gstin AS gstin,
    if(igst_rate > 0, igst_rate, cgst_rate::DECIMAL(28, 2) + sgst_rate) AS tax_rate,
    count(DISTINCT guid) AS document_count,
    sum(if(voucher_type = 'Credit Note', -item_total, item_total)) AS taxable_value,
    sum(posted_igst) AS igst, sum(posted_cgst) AS cgst, sum(posted_sgst) AS sgst
FROM taxed_lines
WHERE item_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
