-- The rows that belong to a voucher, each with the row of its header.
SELECT *,
    if(voucher_type IN ('Receipt', 'Payment'), row_id,
        min(row_id) OVER (PARTITION BY company_id, guid)) AS header_row
FROM transaction_rows
WHERE guid IS NOT NULL
