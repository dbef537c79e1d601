-- The legs of journal vouchers.
SELECT header_row, leg_no, company_id, guid, role, ledger, is_debit, amount
FROM postings_all WHERE voucher_type = 'Journal'
