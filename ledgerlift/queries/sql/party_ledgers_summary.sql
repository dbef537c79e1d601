-- Summary customer and vendor ledgers.
SELECT party_type, row_id, company_id, contact_id,
    coalesce(given || ' ' || family, given, family, company_name) AS ledger_name, parent_group,
    true AS bill_wise, billing_address AS address,
    if(party_type = 'customer', billing_state, NULL) AS state,
    abs(nullif(opening_balance, 0))
        || if((opening_balance > 0) = (party_type = 'customer'), ' Dr', ' Cr') AS opening_text
FROM clean_contacts
JOIN (
    SELECT 'customer', row_id, as_text(first_name), as_text(last_name) FROM customer_contacts
    UNION ALL SELECT 'vendor', row_id, as_text(first_name), as_text(last_name) FROM vendor_contacts
) AS persons (party_type, row_id, given, family) USING (party_type, row_id)
WHERE ledger_name IS NOT NULL
