-- The closest master of each ledger without one. Each character is first given a byte of its own,
-- because levenshtein counts bytes.
WITH pairs AS (
    SELECT company_id, missing.ledger, masters.ledger AS master,
        regexp_replace(as_ascii_lower(missing.ledger), ' +', ' ', 'g') AS one,
        regexp_replace(as_ascii_lower(masters.ledger), ' +', ' ', 'g') AS other,
        array_to_string(list_distinct(string_split(one || other, '')), '') AS characters
    FROM missing_ledgers AS missing JOIN merge_masters_combine AS masters USING (company_id)
    WHERE abs(length(one) - length(other)) <= 2
), measured AS (
    SELECT *, levenshtein(translate(one, characters, bytes), translate(other, characters, bytes))
        AS edits
    FROM pairs, (SELECT string_agg(chr(range::INT), '') AS bytes FROM range(1, 128))
)
SELECT company_id, ledger, first(master ORDER BY edits, master) AS suggested_ledger,
    min(edits)::INT AS distance, count(master) AS close_candidates
FROM missing_ledgers LEFT JOIN (SELECT * FROM measured WHERE edits <= 2) USING (company_id, ledger)
WHERE ledger IS NOT NULL
GROUP BY company_id, ledger
