-- Contacts whose tax id or registration type is wrong.
WITH contacts AS (
    SELECT *, regexp_full_match(gstin, '\d{2}[A-Z]{5}\d{4}[A-Z][A-Z\d]Z[A-Z\d]') AS well_formed,
        as_state_code(place_of_supply) AS place_code
    FROM clean_contacts
)
SELECT * FROM (
    SELECT party_type, row_id,
        unnest([
            if(NOT well_formed, 'malformed_tax_id', NULL),
            if(well_formed AND regexp_full_match(place_code, '\d\d') AND place_code <> gstin[:2],
                'state_mismatch', NULL),
            if(gstin IS NOT NULL AND coalesce(gst_treatment, '')
                    NOT IN ('Regular', 'Consumer', 'Unregistered', 'Composition', 'SEZ'),
                'type_defaulted', NULL),
            if(gstin IS NULL AND gst_treatment IN ('Regular', 'Composition', 'SEZ'),
                'missing_tax_id', NULL)
        ]) AS issue,
        company_id, gstin
    FROM contacts
) WHERE issue IS NOT NULL
