-- The buyer or seller block of trade vouchers.
SELECT voucher_type, header_row, company_id, party_name,
    list_filter(
        CASE WHEN voucher_type = 'Purchase' THEN NULL
            WHEN shipping_address IS NOT NULL THEN [shipping_address, shipping_street2]
            WHEN billing_address IS NOT NULL THEN [billing_address, billing_street2]
            ELSE [] END,
        lambda line: line IS NOT NULL
    ) AS address_lines,
    coalesce(shipping_state, billing_state) AS state,
    if(voucher_type = 'Purchase', NULL, coalesce(shipping_country, billing_country, 'India'))
        AS country,
    gstin, if(gstin IS NULL, NULL, gst_treatment) AS registration_type,
    if(voucher_type = 'Sales', as_state_code(place_of_supply), NULL) AS place_code,
    associated_invoice_number AS original_number,
    if(original_number IS NULL, NULL, associated_invoice_date) AS original_date
FROM header_rows
WHERE voucher_type IN ('Sales', 'Purchase', 'Credit Note')
