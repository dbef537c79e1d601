-- Numbers that different vouchers of one type share.
SELECT company_id, voucher_type, voucher_number, count(DISTINCT guid) AS guid_count,
    count(DISTINCT party_name) AS party_count, first_guid,
    sum(amount) FILTER (guid <> first_guid) AS lost_amount
FROM (
    SELECT *, first(guid) OVER (
        PARTITION BY company_id, voucher_type, voucher_number ORDER BY header_row) AS first_guid
    FROM voucher_headers WHERE voucher_type <> 'Journal' AND voucher_number IS NOT NULL
)
GROUP BY ALL
HAVING guid_count > 1
