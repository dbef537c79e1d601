-- Each company's ten tables in load order, and whether each can be loaded.
WITH counts (company_id, load_order, row_count) AS (
    SELECT company_id, 1, count(*) FROM account_chart GROUP BY 1
    UNION ALL SELECT company_id, 2, count(*) FROM stock_items GROUP BY 1
    UNION ALL SELECT company_id, 3, count(*) FROM customer_contacts GROUP BY 1
    UNION ALL SELECT company_id, 4, count(*) FROM vendor_contacts GROUP BY 1
    UNION ALL SELECT company_id, 5, count(*) FROM invoice_lines GROUP BY 1
    UNION ALL SELECT company_id, 6, count(*) FROM customer_payments GROUP BY 1
    UNION ALL SELECT company_id, 7, count(*) FROM bill_lines GROUP BY 1
    UNION ALL SELECT company_id, 8, count(*) FROM vendor_payments GROUP BY 1
    UNION ALL SELECT company_id, 9, count(*) FROM credit_note_lines GROUP BY 1
    UNION ALL SELECT company_id, 10, count(*) FROM journal_lines GROUP BY 1
), steps (source_table, load_order, needs) AS (
    VALUES ('account_chart', 1, [1]), ('stock_items', 2, [2]), ('customer_contacts', 3, [3]),
        ('vendor_contacts', 4, [4]), ('invoice_lines', 5, [1, 3, 5]),
        ('customer_payments', 6, [1, 3, 6]), ('bill_lines', 7, [1, 4, 7]),
        ('vendor_payments', 8, [1, 4, 8]), ('credit_note_lines', 9, [1, 3, 9]),
        ('journal_lines', 10, [1, 10])
), companies AS (
    SELECT company_id, list(load_order) AS has, unnest(range(1, 11))::INT AS load_order
    FROM counts GROUP BY company_id
)
SELECT company_id, source_table, load_order, if(load_order <= 4, 'master', 'voucher') AS kind,
    coalesce(row_count, 0) AS row_count, list_has_all(has, needs) AS ready
FROM companies JOIN steps USING (load_order) LEFT JOIN counts USING (company_id, load_order)
