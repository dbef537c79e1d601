-- The tax legs of item lines.
SELECT voucher_type, row_id, role, company_id,
    if(voucher_type = 'Purchase', 'Input ', 'Output ') || upper(role) AS ledger,
    voucher_type <> 'Credit Note' AS is_debit, if(is_debit, tax, -tax) AS amount
FROM (UNPIVOT (FROM voucher_rows) ON igst, cgst, sgst INTO NAME role VALUE tax)
WHERE item_name IS NOT NULL
    AND CASE WHEN igst_rate > 0 THEN role = 'igst' AND tax <> 0
        WHEN cgst_rate > 0 OR sgst_rate > 0 THEN role <> 'igst' AND tax > 0 END
