-- Header columns that later lines contradict.
WITH compared AS (
    SELECT voucher_type, header_row, company_id, line.row_id,
        replace(line.source_table, '_lines', '') AS document,
        unnest([
            if(line.voucher_number IS DISTINCT FROM head.voucher_number,
                document || '_number', NULL),
            if(line.voucher_date IS DISTINCT FROM head.voucher_date, document || '_date', NULL),
            if(line.customer_name IS DISTINCT FROM head.customer_name, 'customer_name', NULL),
            if(line.vendor_name IS DISTINCT FROM head.vendor_name, 'vendor_name', NULL),
            if(line.total IS DISTINCT FROM head.total, 'total', NULL)
        ]) AS column_name
    FROM voucher_rows AS line JOIN header_rows AS head USING (voucher_type, header_row, company_id)
)
SELECT voucher_type, header_row, column_name, company_id, count(*) AS differing_lines,
    min(row_id) AS first_differing_row
FROM compared WHERE column_name IS NOT NULL
GROUP BY ALL
