-- Every advance against every open bill of its party, where their stretches of money overlap.
WITH advances AS (
    SELECT company_id, if(voucher_type = 'Receipt', 'receivable', 'payable') AS side, party_name,
        header_row, amount,
        sum(amount) OVER (
            PARTITION BY company_id, voucher_type, party_name
            ORDER BY voucher_date NULLS LAST, header_row) AS advance_end
    FROM voucher_headers ANTI JOIN bill_allocations USING (voucher_type, header_row)
    WHERE voucher_type IN ('Receipt', 'Payment') AND amount > 0
), bills AS (
    SELECT *,
        sum(outstanding) OVER (
            PARTITION BY company_id, side, party_name
            ORDER BY bill_date NULLS LAST, bill_name) AS bill_end
    FROM outstanding_bills WHERE status = 'open' AND bill_name IS NOT NULL
)
SELECT side, header_row, bill_name, company_id, party_name,
    least(advance_end, bill_end) - greatest(advance_end - amount, bill_end - outstanding)
        AS allocated,
    advance_end - least(advance_end, bill_end) AS advance_left,
    bill_end - least(advance_end, bill_end) AS bill_left
FROM advances JOIN bills USING (company_id, side, party_name)
WHERE allocated > 0
