-- Units, stock groups and stock items.
SELECT company_id, 'STOCKITEM' AS kind, as_text(item_name) AS master_name, row_id,
    coalesce(as_text(item_type), 'Primary') AS parent, 'Nos' AS base_unit
FROM stock_items
UNION SELECT company_id, 'STOCKGROUP', coalesce(as_text(item_type), 'Primary'), NULL, NULL, NULL
FROM stock_items
UNION SELECT company_id, 'UNIT', 'Nos', NULL, NULL, NULL FROM stock_items
