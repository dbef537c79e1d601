-- The company that each backup's folder names point to.
WITH names AS (
    SELECT company_id AS backup_id, root,
        regexp_replace(as_text(part), '_\d{4}-\d\d-\d\d$', '') AS undated,
        as_text(undated) AS name
    FROM (SELECT DISTINCT company_id, root, unnest(split(root, '/')) AS part FROM verify_backups)
), matched AS (
    SELECT backup_id, root, count(name) AS named, count(DISTINCT company_id) AS candidates,
        if(candidates = 1, min(company_id), NULL) AS sole
    FROM names LEFT JOIN (SELECT company_id, as_text(company_name) AS spelt FROM companies)
        ON regexp_replace(as_ascii_lower(name), ' +', ' ', 'g')
            = regexp_replace(as_ascii_lower(spelt), ' +', ' ', 'g')
    GROUP BY backup_id, root
)
SELECT backup_id, root, (SELECT count(*) FROM export_files WHERE company_id = backup_id) AS files,
    candidates, sole AS company_id,
    CASE WHEN named = 0 THEN 'unnamed' WHEN candidates = 0 THEN 'unknown'
        WHEN candidates > 1 THEN 'ambiguous'
        WHEN count(*) OVER (PARTITION BY sole) > 1 THEN 'duplicate' ELSE 'assigned' END AS status
FROM matched
