-- The legs of credit note vouchers.
SELECT header_row, leg_no, company_id, guid, role, ledger, is_debit, amount
FROM postings_all WHERE voucher_type = 'Credit Note'
