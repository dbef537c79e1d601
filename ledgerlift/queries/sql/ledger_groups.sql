-- The groups that each company needs.
SELECT company_id, parent_group AS group_name,
    if(parent_group LIKE 'Sundry %', 'Primary', NULL) AS parent,
    row_number() OVER (PARTITION BY company_id ORDER BY parent_group)::INT AS sort_no
FROM (SELECT DISTINCT company_id, parent_group FROM map_account_groups)
WHERE parent_group <> 'Suspense A/c'
