-- The earliest version of each invoice in the feed.
SELECT company_id, guid, exported_at, voucher_number, voucher_date, party_name, amount, legs
FROM version_headers
QUALIFY exported_at = min(exported_at) OVER (PARTITION BY company_id, guid)
