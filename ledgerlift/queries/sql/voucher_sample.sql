-- Ten vouchers per company and type, by their ticket under seed 42.
SELECT company_id, voucher_type,
    row_number() OVER (
        PARTITION BY company_id, voucher_type
        ORDER BY sha256('42:' || company_id || ':' || guid), header_row
    )::INT AS sample_no,
    header_row, guid, voucher_number, voucher_date, party_name, amount
FROM voucher_headers
QUALIFY sample_no <= 10
