-- Each version against the one before it.
WITH compared AS (
    SELECT company_id, invoice_id, new.exported_at, old.guid IS NULL AS is_new,
        (new.voucher_number, new.voucher_date, new.party_name, new.amount) IS DISTINCT FROM
            (old.voucher_number, old.voucher_date, old.party_name, old.amount) AS header_differs,
        new.entries IS DISTINCT FROM old.entries AS legs_differ,
        new.amount::DECIMAL(28, 2) - coalesce(old.amount, 0) AS total_change
    FROM version_headers AS new
    LEFT JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM version_headers) AS old
        USING (company_id, invoice_id, version_no)
    WHERE new.exported_at IS NOT NULL
)
SELECT company_id, invoice_id, exported_at,
    CASE WHEN is_new THEN 'new' WHEN header_differs OR legs_differ THEN 'changed'
        ELSE 'unchanged' END AS change_kind,
    if(is_new, NULL, header_differs) AS header_changed,
    if(is_new, NULL, legs_differ) AS legs_changed, total_change
FROM compared
