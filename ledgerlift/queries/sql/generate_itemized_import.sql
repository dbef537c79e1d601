-- What each company's itemized file sets hold.
WITH sets (source, file_set, load_order) AS (
    VALUES ('account', 'ledgers', 1), ('party', 'parties', 2), ('Sales', 'sales', 3),
        ('Purchase', 'purchases', 4), ('Receipt', 'receipts', 5), ('Payment', 'payments', 6),
        ('Credit Note', 'credit_notes', 7), ('Journal', 'journals', 8)
), content (company_id, source, is_leg, debit) AS (
    SELECT company_id, 'account', false, 0 FROM ledger_groups
    UNION ALL SELECT company_id, 'account', false, 0 FROM account_ledgers
    UNION ALL SELECT company_id, 'party', false, 0 FROM party_ledgers
    UNION ALL SELECT company_id, voucher_type, false, 0 FROM voucher_headers
    UNION ALL SELECT company_id, voucher_type, true, if(is_debit, amount, 0) FROM postings_all
)
SELECT company_id, file_set, load_order,
    if(load_order <= 2, 'All Masters', 'Vouchers') AS report_name,
    count(*) FILTER (NOT is_leg) AS elements, count(*) FILTER (is_leg) AS legs,
    sum(debit) AS debit_total
FROM content JOIN sets USING (source)
GROUP BY ALL
