-- One header per itemized voucher.
SELECT voucher_type, header_row, company_id, guid, voucher_number, voucher_date, party_name,
    narration, if(voucher_type = 'Journal', debits, total) AS amount
FROM header_rows
JOIN (
    SELECT voucher_type, header_row, coalesce(sum(debit) FILTER (debit > 0), 0) AS debits
    FROM voucher_rows GROUP BY ALL
) USING (voucher_type, header_row)
