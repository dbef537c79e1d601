-- Contradictions between tax id, place of supply and kind of tax.
WITH codes AS (
    SELECT voucher_type, header_row, company_id,
        coalesce(as_state_code(source_of_supply), left(supplier_gst_registration_number, 2))
            AS origin_code,
        as_state_code(coalesce(destination_of_supply, place_of_supply)) AS destination_code,
        left(gstin, 2) AS party_code
    FROM header_rows WHERE voucher_type IN ('Sales', 'Purchase', 'Credit Note')
), documents AS (
    SELECT voucher_type, header_row, company_id, roles,
        nullif(regexp_extract(COLUMNS('_code$'), '^\d\d$'), '')
    FROM codes LEFT JOIN (
        SELECT voucher_type, header_row, list(DISTINCT role) AS roles FROM postings_all GROUP BY ALL
    ) USING (voucher_type, header_row)
)
SELECT * FROM (
    SELECT voucher_type, header_row,
        unnest([
            if(origin_code || destination_code IS NULL, 'no_state', NULL),
            if(party_code <> if(voucher_type = 'Purchase', origin_code, destination_code),
                'tax_id_state', NULL),
            if(origin_code = destination_code AND 'igst' IN roles, 'igst_within_state', NULL),
            if(origin_code <> destination_code AND list_has_any(roles, ['cgst', 'sgst']),
                'local_tax_across_states', NULL)
        ]) AS issue,
        company_id, origin_code, destination_code, party_code
    FROM documents
) WHERE issue IS NOT NULL
