-- Contacts joined by the transitive closure of shared identifiers.
WITH RECURSIVE identifiers AS (
    SELECT party_type, company_id, row_id, regexp_replace(mobile, '\D', '', 'g') AS digits,
        unnest([
            'id ' || contact_id, if(length(gstin) = 15, 'tax ' || as_ascii_lower(gstin), NULL),
            if('@' IN email, 'mail ' || as_ascii_lower(email), NULL),
            if(length(digits) >= 8, 'mobile ' || digits, NULL)
        ]) AS identifier
    FROM clean_contacts
), links AS (
    SELECT party_type, one.row_id AS reached, other.row_id AS further
    FROM identifiers AS one JOIN identifiers AS other USING (party_type, company_id, identifier)
), reach AS (
    SELECT party_type, row_id, row_id AS reached FROM clean_contacts
    UNION SELECT party_type, row_id, further FROM reach JOIN links USING (party_type, reached)
)
SELECT party_type, row_id, company_id, cluster_row, count(*) OVER members AS cluster_size,
    count(DISTINCT party_name) OVER members AS ledger_names
FROM clean_contacts
JOIN (SELECT party_type, row_id, min(reached) AS cluster_row FROM reach GROUP BY ALL)
    USING (party_type, row_id)
WINDOW members AS (PARTITION BY party_type, cluster_row)
