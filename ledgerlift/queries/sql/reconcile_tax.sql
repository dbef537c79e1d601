-- Stated against posted tax.
SELECT company_id, voucher_type, tax_month, tax_kind, sum(stated) AS source_tax,
    sum(if(posted <> 0, stated, 0)) AS posted_tax, source_tax - posted_tax AS difference,
    abs(difference) <= 0.01 AS agrees
FROM (
    SELECT company_id, voucher_type, tax_month,
        unnest(['igst', 'cgst', 'sgst', 'cess']) AS tax_kind,
        unnest([igst, cgst, sgst, cess]) AS stated,
        unnest([posted_igst, posted_cgst, posted_sgst, 0]) AS posted
    FROM taxed_lines
)
GROUP BY 1, 2, 3, 4
HAVING source_tax <> 0 OR posted_tax <> 0
