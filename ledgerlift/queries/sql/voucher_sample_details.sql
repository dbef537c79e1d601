-- Every leg of the sampled vouchers.
SELECT drawn.company_id, voucher_type, sample_no, coalesce(leg_no, 0) AS leg_no, drawn.guid,
    drawn.voucher_number, drawn.voucher_date, drawn.party_name, narration, role, ledger, is_debit,
    legs.amount, coalesce(source_row, header_row) AS source_row, bill_type, bill_name, bill_amount
FROM voucher_sample AS drawn
JOIN voucher_headers USING (voucher_type, header_row)
LEFT JOIN sourced_legs AS legs USING (voucher_type, header_row)
LEFT JOIN (
    SELECT voucher_type, header_row, 'party' AS role, bill_type, bill_name, amount AS bill_amount
    FROM bill_allocations
) USING (voucher_type, header_row, role)
