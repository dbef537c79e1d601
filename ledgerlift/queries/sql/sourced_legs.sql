-- All itemized legs with the row that gave each. In a voucher they follow part, row and role.
WITH legs (voucher_type, header_row, part, row_id, role, ledger, is_debit, amount) AS (
    SELECT voucher_type, header_row, if(voucher_type IN ('Credit Note', 'Receipt'), 3, 1), row_id,
        'party', party_name, voucher_type = 'Payment', if(voucher_type = 'Payment', total, -total)
    FROM header_rows WHERE voucher_type <> 'Journal'
    UNION ALL
    SELECT voucher_type, header_row, 2, row_id, 'bank',
        coalesce(deposit_ledger, paid_through_ledger), voucher_type = 'Receipt',
        if(voucher_type = 'Receipt', total, -total)
    FROM header_rows WHERE voucher_type IN ('Receipt', 'Payment')
    UNION ALL
    SELECT voucher_type, header_row, 2, row_id, 'item',
        coalesce(sales_ledger, purchase_ledger, return_ledger), true, item_total
    FROM voucher_rows WHERE item_name IS NOT NULL
    UNION ALL
    SELECT voucher_type, header_row, 2, row_id, role, ledger, is_debit, amount
    FROM tax_legs JOIN voucher_rows USING (voucher_type, row_id)
    UNION ALL
    SELECT voucher_type, header_row, 3, row_id, 'round_off', 'Round Off', round_off > 0, round_off
    FROM header_rows WHERE voucher_type IN ('Sales', 'Purchase') AND round_off <> 0
    UNION ALL
    SELECT voucher_type, header_row, 2, row_id, 'debit', account, true, debit
    FROM voucher_rows WHERE debit > 0
    UNION ALL
    SELECT voucher_type, header_row, 2, row_id, 'credit', account, false, -credit
    FROM voucher_rows WHERE credit > 0
)
SELECT voucher_type, header_row,
    row_number() OVER (
        PARTITION BY voucher_type, header_row
        ORDER BY part, row_id, role NOT IN ('item', 'debit'), role
    )::INT AS leg_no,
    company_id, guid, role, ledger, is_debit, legs.amount, voucher_number, voucher_date,
    if(voucher_type = 'Sales' OR (voucher_type = 'Credit Note' AND role LIKE '_gst'),
        -legs.amount, legs.amount) AS book_amount,
    row_id AS source_row
FROM legs JOIN voucher_headers USING (voucher_type, header_row)
