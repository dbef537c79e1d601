-- What remains of each bill.
SELECT company_id, if(voucher_type IN ('Purchase', 'Payment'), 'payable', 'receivable') AS side,
    party_name, bill_name, min(voucher_date) FILTER (bill_type = 'New Ref') AS bill_date,
    sum(if(bill_type = 'New Ref', -amount, 0)) AS billed,
    sum(CASE WHEN bill_type = 'New Ref' THEN 0 WHEN voucher_type = 'Payment' THEN amount
        ELSE -amount END) AS settled,
    billed - settled AS outstanding,
    CASE WHEN max(bill_type) <> 'New Ref' THEN 'orphan' WHEN outstanding < 0 THEN 'overpaid'
        ELSE 'open' END AS status
FROM bill_allocations
GROUP BY 1, 2, 3, 4
HAVING outstanding <> 0
