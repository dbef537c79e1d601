-- What each company's summary file sets hold.
WITH sets (source, file_set) AS (
    VALUES ('account', '01_chart_of_accounts'), ('stock', '02_items'), ('customer', '03_contacts'),
        ('vendor', '04_vendors'), ('Sales', '05_invoices'), ('Receipt', '06_customer_payments'),
        ('Purchase', '07_bills'), ('Payment', '08_vendor_payments'),
        ('Credit Note', '09_credit_notes'), ('Journal', '10_journals')
), content (company_id, source, piece, credit) AS (
    SELECT company_id, 'account', 'master', 0 FROM account_ledgers_summary
    UNION ALL SELECT company_id, 'stock', 'master', 0 FROM stock_masters
    UNION ALL SELECT company_id, party_type, 'master', 0 FROM party_ledgers_summary
    UNION ALL SELECT company_id, voucher_type, 'master', 0 FROM ledger_registry
    UNION ALL SELECT company_id, voucher_type, 'voucher', 0 FROM summary_legs WHERE leg_no = 1
    UNION ALL SELECT company_id, voucher_type, 'leg', if(is_debit, 0, amount) FROM summary_legs
    UNION ALL SELECT company_id, voucher_type, 'voucher', 0
        FROM voucher_headers WHERE voucher_type = 'Journal'
    UNION ALL SELECT company_id, 'Journal', 'leg', if(is_debit, 0, -amount) FROM post_journals
)
SELECT company_id, file_set, if(file_set < '05', 'All Masters', 'Vouchers') AS report_name,
    count(*) FILTER (piece = 'master') AS masters, count(*) FILTER (piece = 'voucher') AS vouchers,
    count(*) FILTER (piece = 'leg') AS legs, sum(credit) AS credit_total
FROM content JOIN sets USING (source)
GROUP BY ALL
