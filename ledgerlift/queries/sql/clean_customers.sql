-- Customers in the party layout.
SELECT row_id, company_id, contact_id, as_text(display_name) AS party_name,
    as_text(company_name) AS company_name, as_text(email_id) AS email, as_text(phone) AS phone,
    as_text(mobile_phone) AS mobile, as_text(gstin) AS gstin,
    as_text(COLUMNS('billing_(address|street2|city|state|country)')),
    as_code(billing_code) AS billing_code,
    as_text(COLUMNS('shipping_(address|street2|city|state|country)')),
    as_code(shipping_code) AS shipping_code,
    as_number(credit_limit) AS credit_limit, as_number(opening_balance) AS opening_balance,
    as_text(status) AS status, as_text(place_of_contact) AS place_of_supply,
    as_text(gst_treatment) AS gst_treatment
FROM customer_contacts
