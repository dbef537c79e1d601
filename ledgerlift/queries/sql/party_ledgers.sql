-- Itemized customer and vendor ledgers.
SELECT party_type, row_id, company_id, party_name AS ledger_name, parent_group, true AS bill_wise,
    opening_balance,
    [line FOR line IN [billing_address, billing_street2] IF line IS NOT NULL] AS address_lines,
    billing_city AS city, billing_state AS state, coalesce(billing_country, 'India') AS country,
    billing_code AS pincode, phone, mobile, email, gstin,
    CASE WHEN gstin IS NULL THEN NULL
        WHEN gst_treatment IN ('Consumer', 'Unregistered', 'Composition', 'SEZ') THEN gst_treatment
        ELSE 'Regular' END AS registration_type,
    if(gstin IS NULL, NULL, as_state_code(place_of_supply)) AS place_code,
    if(bank_account || bank_name IS NULL, NULL, COLUMNS('^bank_'))
FROM clean_contacts
WHERE party_name IS NOT NULL
