-- How complete each backup is.
SELECT company_id, files_seen, root, complete,
    coalesce(list(file_name ORDER BY file_name) FILTER (NOT present), []) AS missing_files,
    max(received_at) FILTER (complete) AS completed_at
FROM verify_backups
JOIN (SELECT company_id, count(*) AS files_seen FROM export_files GROUP BY 1) USING (company_id)
LEFT JOIN export_files USING (company_id, file_id)
GROUP BY ALL
