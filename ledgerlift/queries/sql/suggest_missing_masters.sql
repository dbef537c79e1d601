-- For each ledger without a master, the master to map it to or to create, and its group.
WITH by_role AS (
    SELECT company_id, ledger,
        CASE WHEN role LIKE '_gst' THEN 'Duties & Taxes'
            WHEN role = 'round_off' THEN 'Indirect Expenses'
            WHEN role = 'bank' THEN if(ledger ILIKE '%cash%', 'Cash-in-Hand', 'Bank Accounts')
            WHEN voucher_type IN ('Purchase', 'Payment')
                THEN if(role = 'item', 'Purchase Accounts', 'Sundry Creditors')
            ELSE if(role = 'item', 'Sales Accounts', 'Sundry Debtors') END AS implied,
        count(*) AS votes
    FROM postings_all WHERE voucher_type <> 'Journal' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY company_id, ledger ORDER BY votes DESC, implied) = 1
), by_name AS (
    SELECT trim(regexp_replace(as_ascii_lower(ledger), ' +', ' ', 'g'), ' .,;') AS name,
        parent_group AS usual, count(*) AS votes
    FROM merge_masters_combine
    WHERE source_kind = 'account' AND parent_group <> 'Suspense A/c' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY votes DESC, usual) = 1
), names AS (
    SELECT *, ledger SIMILAR TO '(Output|Input) [CSI]GST' AS is_tax,
        coalesce(distance = 0, false) OR (close_candidates = 1 AND NOT is_tax) AS maps,
        trim(regexp_replace(as_ascii_lower(ledger), ' +', ' ', 'g'), ' .,;') AS name
    FROM suggest_ledger_names JOIN missing_ledgers USING (company_id, ledger)
)
SELECT company_id, ledger, if(maps, 'map_to_existing', 'create') AS action,
    if(maps, suggested_ledger, ledger) AS master,
    if(is_tax AND NOT maps, 'Duties & Taxes', coalesce(near, usual, implied, 'Suspense A/c'))
        AS parent_group,
    CASE WHEN is_tax AND NOT maps THEN 'tax_ledger' WHEN near IS NOT NULL THEN 'master'
        WHEN usual IS NOT NULL THEN 'other_companies' WHEN implied IS NOT NULL THEN 'role' END
        AS group_from,
    parent_group LIKE 'Sundry %' AS bill_wise, legs
FROM names
LEFT JOIN by_role USING (company_id, ledger)
LEFT JOIN by_name USING (name)
LEFT JOIN (
    SELECT company_id, ledger AS suggested_ledger, parent_group AS near FROM merge_masters_combine
) USING (company_id, suggested_ledger)
