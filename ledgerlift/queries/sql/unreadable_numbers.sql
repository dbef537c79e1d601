-- Number cells that hold something unreadable.
SELECT * FROM raw_cells
WHERE regexp_matches(
        column_name,
        'balance|amount|total|price|rate|^[csi]gst|^(cess|quantity|debit|credit|credit_limit)$'
        || '|^(shipping_charge|round_off|adjustment)$'
    )
    AND cell_text IS NOT NULL
    AND CASE column_name
        WHEN 'quantity' THEN try_cast(as_numeral(cell_text) AS DECIMAL(18, 4)) IS NULL
        ELSE try_cast(as_numeral(cell_text) AS DECIMAL(18, 2)) IS NULL
    END
