-- Per company and check, what differs between the source and the imported vouchers.
WITH imported AS (
    SELECT voucher_type, header_row FROM guarded_import WHERE outcome = 'imported'
), bills AS (
    SELECT company_id, voucher_type, party_name, voucher_number AS bill_name, balance AS part
    FROM header_rows WHERE voucher_type IN ('Sales', 'Purchase')
    UNION ALL
    SELECT company_id, voucher_type, party_name, bill_name,
        if(voucher_type IN ('Receipt', 'Credit Note'), -amount, amount)
    FROM bill_allocations JOIN imported USING (voucher_type, header_row)
), taxes AS (
    SELECT company_id, voucher_type, tax_month, imported.header_row IS NOT NULL AS arrived,
        unnest(range(4)) AS tax_kind, unnest([igst, cgst, sgst, cess]) AS stated,
        unnest([posted_igst, posted_cgst, posted_sgst, 0]) AS posted
    FROM taxed_lines LEFT JOIN imported USING (voucher_type, header_row)
), differences (company_id, check_name, difference) AS (
    SELECT company_id, 'vouchers', amount
    FROM voucher_headers ANTI JOIN imported USING (voucher_type, header_row)
    UNION ALL
    SELECT company_id, 'trial_balance', difference FROM reconcile_trial_balance
    UNION ALL
    SELECT company_id, if(voucher_type IN ('Purchase', 'Payment'), 'payable', 'receivable'),
        sum(part)
    FROM bills GROUP BY 1, 2, party_name, bill_name
    UNION ALL
    SELECT company_id, 'tax', sum(if(arrived AND posted <> 0, 0, stated))
    FROM taxes GROUP BY company_id, voucher_type, tax_month, tax_kind
)
SELECT company_id, check_name, count(difference) AS failures,
    coalesce(sum(abs(difference)), 0) AS total_gap,
    coalesce(max(abs(difference)), 0) AS largest_gap,
    sum(count(difference)) OVER (PARTITION BY company_id) = 0 AS approved
FROM (
    SELECT company_id,
        unnest(['vouchers', 'trial_balance', 'receivable', 'payable', 'tax']) AS check_name
    FROM known_companies
) LEFT JOIN (
    SELECT * FROM differences WHERE check_name = 'vouchers' OR abs(difference) > 0.01
) USING (company_id, check_name)
GROUP BY company_id, check_name
