-- The legs of payment vouchers.
SELECT header_row, leg_no, company_id, guid, role, ledger, is_debit, amount,
    count(*) OVER (PARTITION BY company_id, guid) > 2 AS repeated_id
FROM postings_all WHERE voucher_type = 'Payment'
