-- Each party's balance at the end of 2024 under both profiles.
WITH listed AS (
    SELECT DISTINCT company_id, one.ledger_name AS itemized_ledger,
        other.ledger_name AS summary_ledger
    FROM party_ledgers AS one
    FULL JOIN party_ledgers_summary AS other USING (party_type, row_id, company_id)
), pairs AS (
    SELECT * FROM listed
    UNION BY NAME (
        SELECT company_id, ledger AS itemized_ledger FROM postings_all WHERE role = 'party'
        EXCEPT SELECT company_id, itemized_ledger FROM listed)
    UNION BY NAME (
        SELECT company_id, ledger AS summary_ledger FROM summary_legs WHERE bill_type IS NOT NULL
        EXCEPT SELECT company_id, summary_ledger FROM listed)
), parts AS (
    SELECT company_id, ledger_name AS summary_ledger, false AS lacks_id,
        left(opening_text, -3)::DECIMAL(28, 2) * if(opening_text LIKE '%Dr', 1, -1) AS part
    FROM (
        SELECT * FROM account_ledgers_summary UNION ALL BY NAME SELECT * FROM party_ledgers_summary
    )
    UNION ALL
    SELECT company_id, ledger, (voucher_type, header_row) IN (
        SELECT ('Receipt', row_id) FROM customer_payments WHERE customer_payment_id IS NULL
        UNION ALL SELECT ('Payment', row_id) FROM vendor_payments WHERE vendor_payment_id IS NULL
    ), -amount
    FROM summary_legs WHERE voucher_date <= DATE '2024-12-31'
    UNION ALL
    SELECT company_id, ledger, false, amount
    FROM postings_all WHERE voucher_type = 'Journal' AND voucher_date <= DATE '2024-12-31'
)
SELECT company_id, itemized_ledger, summary_ledger, coalesce(closing, 0) AS itemized_balance,
    coalesce(total, 0) AS summary_balance, coalesce(stray, 0) AS without_id,
    summary_balance - itemized_balance AS difference,
    CASE WHEN itemized_ledger IS NULL OR summary_ledger IS NULL THEN 'one_sided'
        WHEN abs(difference) <= 0.01 THEN 'match'
        WHEN abs(difference - without_id) <= 0.01 THEN 'payments_without_id'
        ELSE 'differs' END AS status
FROM pairs
LEFT JOIN (
    SELECT company_id, ledger AS itemized_ledger, closing_balance AS closing FROM trial_balance
) USING (company_id, itemized_ledger)
LEFT JOIN (
    SELECT company_id, summary_ledger, sum(part) AS total, sum(part) FILTER (lacks_id) AS stray
    FROM parts GROUP BY ALL
) USING (company_id, summary_ledger)
WHERE coalesce(itemized_ledger, summary_ledger) IS NOT NULL
