-- The latest version of each invoice that is new, or whose element shows something else.
WITH cells AS (
    SELECT row_id, exported_at,
        as_text(COLUMNS('^(notes|gstin|gst_treatment|place_of_supply|billing_.*|shipping_.*)$'))
    FROM (SELECT DISTINCT * FROM invoice_feed UNION ALL BY NAME SELECT * FROM invoice_lines)
), shown AS (
    SELECT head.*, (
        list_transform([voucher_number, party_name, notes, coalesce(shipping_state, billing_state),
            coalesce(shipping_country, billing_country, 'India'), (gstin IS NULL)::VARCHAR, gstin,
            if(gstin IS NULL, NULL, gst_treatment), as_state_code(place_of_supply)]
            || list_filter(CASE
                WHEN shipping_address IS NOT NULL THEN [shipping_address, shipping_street2]
                WHEN billing_address IS NOT NULL THEN [billing_address, billing_street2]
                ELSE [] END, lambda line: line IS NOT NULL),
            lambda said: as_xml_text(said)),
        voucher_date,
        list_transform(entries, lambda leg: (as_xml_text(leg[1]), leg[2])),
        sides
    ) AS element
    FROM version_headers AS head
    JOIN cells ON cells.row_id = head.row_id
        AND cells.exported_at IS NOT DISTINCT FROM head.exported_at
    JOIN (
        SELECT company_id, guid, version_no, list(is_debit ORDER BY leg_no) AS sides
        FROM version_legs GROUP BY ALL
    ) USING (company_id, guid, version_no)
)
SELECT company_id, guid, if(old.row_id IS NULL, 'new', 'changed') AS file_set, new.exported_at,
    new.voucher_number, new.voucher_date, new.amount, new.legs
FROM (
    SELECT * FROM shown QUALIFY exported_at = max(exported_at) OVER (PARTITION BY company_id, guid)
) AS new
LEFT JOIN (SELECT * FROM shown WHERE exported_at IS NULL) AS old USING (company_id, guid)
WHERE new.element IS DISTINCT FROM old.element
