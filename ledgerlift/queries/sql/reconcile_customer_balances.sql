-- Customer movements by id and payment against those by name and row.
WITH movements AS (
    SELECT company_id, party_name, coalesce(listed_name, party_name) AS source_name,
        if(voucher_type = 'Sales', total, -total) AS movement,
        row_id = min(row_id) OVER (PARTITION BY company_id, guid) AS is_first
    FROM header_rows LEFT JOIN (
        SELECT company_id, contact_id AS customer_id,
            last(party_name ORDER BY row_id) AS listed_name
        FROM clean_customers WHERE party_name IS NOT NULL GROUP BY ALL
    ) USING (company_id, customer_id)
    WHERE voucher_type IN ('Sales', 'Credit Note', 'Receipt')
)
SELECT company_id, ledger, sum(in_source) AS source_movement, sum(in_books) AS book_movement,
    source_movement - book_movement AS difference
FROM (
    SELECT company_id, party_name AS ledger, 0 AS in_source, movement AS in_books FROM movements
    UNION ALL SELECT company_id, source_name, movement, 0 FROM movements WHERE is_first
)
GROUP BY 1, 2
HAVING abs(difference) > 0.01
