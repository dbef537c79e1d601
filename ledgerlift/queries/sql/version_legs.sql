-- The sales legs of every version of every invoice.
WITH lines AS (
    SELECT *, row_id = min(row_id) OVER version AS is_first,
        row_id = max(row_id) OVER version AS is_last,
        arg_min(round_off, row_id) OVER version AS rounding, item_name IS NOT NULL AS is_item,
        is_item AND igst_rate <= 0 AND greatest(cgst_rate, sgst_rate) > 0 AS is_local
    FROM version_lines
    WINDOW version AS (PARTITION BY company_id, guid, version_no)
), candidates AS (
    SELECT company_id, guid, version_no, exported_at, row_id, unnest(range(6)) AS slot,
        unnest(['party', 'item', 'igst', 'cgst', 'sgst', 'round_off']) AS role,
        unnest([customer_name, coalesce(account, 'Sales Account'), 'Output IGST', 'Output CGST',
            'Output SGST', 'Round Off']) AS ledger,
        unnest([-total, item_total, igst, cgst, sgst, rounding]) AS amount,
        unnest([is_first, is_item, is_item AND igst_rate > 0 AND igst <> 0, is_local AND cgst > 0,
            is_local AND sgst > 0, is_last AND rounding <> 0]) AS is_posted
    FROM lines
)
SELECT company_id, guid,
    row_number() OVER (PARTITION BY company_id, guid, version_no ORDER BY row_id, slot)::INT
        AS leg_no,
    exported_at, role, ledger, if(role = 'round_off', amount > 0, role <> 'party') AS is_debit,
    amount, version_no
FROM candidates WHERE is_posted
