-- The legs of the last version of each invoice.
SELECT * EXCLUDE (version_no) FROM version_legs
QUALIFY version_no = max(version_no) OVER (PARTITION BY company_id, guid)
