-- The customer's name on summary vouchers.
SELECT voucher_type, row_id AS header_row, company_id, customer_id, customer_name AS own_name,
    coalesce(canonical, customer_name) AS party_name, canonical IS NOT NULL AS resolved
FROM (
    SELECT * EXCLUDE (header_row) FROM header_rows WHERE voucher_type IN ('Sales', 'Credit Note')
    UNION ALL SELECT * FROM transaction_rows WHERE voucher_type = 'Receipt'
) LEFT JOIN (
    SELECT company_id, contact_id AS customer_id, last(ledger_name ORDER BY row_id) AS canonical
    FROM party_ledgers_summary WHERE party_type = 'customer' GROUP BY ALL
) USING (company_id, customer_id)
