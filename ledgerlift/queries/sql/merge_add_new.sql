-- The first version of each invoice.
SELECT company_id, guid, exported_at, voucher_number, voucher_date, party_name, amount, legs
FROM version_headers WHERE version_no = 1
