-- One row per version of every invoice, with its legs in a list.
SELECT company_id, guid, exported_at, invoice_number AS voucher_number,
    invoice_date AS voucher_date, customer_name AS party_name, total AS amount,
    len(entries) AS legs, entries, version_no, invoice_id, row_id
FROM version_lines JOIN (
    SELECT company_id, guid, version_no, list((ledger, amount) ORDER BY leg_no) AS entries
    FROM version_legs GROUP BY ALL
) USING (company_id, guid, version_no)
QUALIFY row_id = min(row_id) OVER (PARTITION BY company_id, guid, version_no)
